"""Byte-level encoding against the tokenizer's library. All texts are made up for the test."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from starmart.llm import byte_pairs, jobs

CHARACTERS = [*"abcdeThing '\n\t 0123.,!?-_éüß日本한🙂‍́\x00\x1c\x85　", "'re", "'s", "\U0003134b", "Ᲊ", " the", "  "]


@pytest.fixture(scope="module")
def library():
    ranks = byte_pairs.parse_ranks(byte_pairs.read_ranks(jobs.byte_pair_ranks()))
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(11)
    texts = ["".join(rng.choices(CHARACTERS, k=rng.randint(0, 40))) for _ in range(600)]
    texts += ["".join(rng.choices("abc", k=5000)), "a" * 9001, "é" * 3000, " " * 4000, "the end. " * 20_000]
    return [*texts, texts[0], None, ""]


def test_ids_equal_the_library(spark, library):
    texts = odd_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("token_ids", F.lit("clash"))
    coded = byte_pairs.encode_documents(frame, jobs.byte_pair_ranks())
    assert coded.columns == ["doc_id", "text", "token_ids", "decoded"]
    rows = coded.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(texts[row.doc_id] or "")
        assert row.decoded == (texts[row.doc_id] or "")
    assert byte_pairs.encode_documents(frame.limit(0), jobs.byte_pair_ranks()).count() == 0


def test_columns_round_trip(spark, library):
    frame = spark.createDataFrame([(t,) for t in odd_texts()], "text string")
    ids = byte_pairs.encode(F.col("text"), jobs.byte_pair_ranks())
    back = frame.select(F.coalesce("text", F.lit("")).alias("text"), byte_pairs.decode(ids, jobs.byte_pair_ranks()).alias("back"))
    assert back.filter("text != back").count() == 0


def test_characters_spread_over_tokens_and_broken_ones(library):
    transducer = byte_pairs.Transducer(byte_pairs.read_ranks(jobs.byte_pair_ranks()))
    single = [transducer.ranks[bytes([b])] for b in ("é🙂" * 3000).encode()]
    assert "".join(transducer.spell(single)) == "é🙂" * 3000
    assert "".join(transducer.spell(single[:-1])) == library.decode(single[:-1])
    assert "".join(transducer.spell([])) == ""


def test_tokens_of_a_long_word_do_not_wait_for_its_end():
    transducer = byte_pairs.Transducer(byte_pairs.read_ranks(jobs.byte_pair_ranks()))
    paths = []
    path = transducer.path
    transducer.path = lambda last, at: paths.append(len(last)) or path(last, at)
    transducer.word(b"abcab" * 10_000)
    assert len(paths) == np.ceil(50_000 / byte_pairs.AHEAD) and max(paths) < 2 * byte_pairs.AHEAD


def test_digest_is_of_little_endian_numbers(spark):
    frame = spark.createDataFrame([([1, 258],), ([],)], "ids array<int>")
    found = [r[0] for r in frame.select(jobs.ids_digest("ids")).collect()]
    assert found == [hashlib.sha256(b"\x01\0\0\0\x02\x01\0\0").hexdigest(), hashlib.sha256(b"").hexdigest()]
