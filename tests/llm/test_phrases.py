"""Phrases against a plain count of all of them. All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import phrases


def every_phrase(docs, top, least):
    """The definition, for small tables."""
    counts, sizes = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        counter = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counter.update(" ".join(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        scored = []
        often = {p: a for p, a in f.items() if a >= least and " " in p}
        for phrase, a in often.items():
            if any(f" {phrase} " in f" {p} " and p != phrase and 100 * b >= 80 * a for p, b in often.items()):
                continue
            words = phrase.split(" ")
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), *cuts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(found)


def made_up_docs():
    rng = random.Random(13)
    words = ["the", "of", "New", "york", "city", "é", "Über", "a-b", "x" * 300, *"abcdefgh"]
    said = ["New york city", "of the city", "é Über", "the the the the the", "A\tb  c"]
    docs = []
    for i in range(400):
        text = "".join(rng.choice([w + " " for w in words] + [s + " " for s in said] * 2 + [". ", ",", "\n", "\x0b", "\x85"]) for _ in range(60))
        docs.append((("en", "fr", None, "und", "en")[i % 5], text))
    return [*docs, docs[0], docs[0], ("en", None), (None, ""), ("de", "just once")]


@pytest.mark.parametrize("top, ahead", [(10, 1), (40, 1), (2000, 8)])
def test_phrases_equal_the_definition(spark, monkeypatch, top, ahead):
    monkeypatch.setattr(phrases, "AHEAD", ahead)
    docs = made_up_docs()
    frame = spark.createDataFrame(docs, "lang string, text string").withColumn("phrase", F.lit("clash"))
    got = phrases.collocations(frame.repartition(3), top=top, least=8)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == every_phrase(docs, top, 8)


def test_filter_that_lets_much_through_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_BITS", 16)
    monkeypatch.setattr(phrases, "KEPT_COUNTS", 50)
    docs = made_up_docs()[:100]
    frame = spark.createDataFrame(docs, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(frame, top=15, least=8).collect())) == every_phrase(docs, 15, 8)


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    huge = 5_000_000_000_000_000
    row = spark.range(1).select(phrases._score(F.lit(huge), F.lit(huge), F.lit(huge + 1)).alias("s")).first()
    assert row.s == 2_000_000 * huge // (2 * huge + 1)
