"""Each operator against a plain computation on small tables with odd rows. All texts are made up for the test."""

import gzip
import hashlib
import os
import random
import tracemalloc
import unicodedata

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from starmart.llm import chat, jobs, line_dedup, mixing, neighbours, pieces, quality, simhash, toxicity, vector_dedup, warc
from starmart.llm.vectors import full_blocks, unpack
from starmart.sources.sinks import state_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_frame(spark, texts, sources=("a", "b", "c", None)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], None) for i, t in enumerate(texts)], DOCS)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(1)
    base = [words(rng, 40) for _ in range(30)]
    near = [t.replace(t.split()[5], "zz", 1) for t in base[:5]]
    return docs_frame(spark, [*base, *near, base[0], base[0], None, "", " \t\n", "one", "One", words(rng, 30_000)])


def test_pieces_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab The▁ \n\té日ﬁ𝒳\x00<>/s[]09.,!²", k=rng.randint(0, 30))) for _ in range(400)]
    texts += [None, "", "a" * 50_000, "   ", words(rng, 5000)]
    df = docs_frame(spark, texts).withColumn("token_ids", F.lit("clash"))
    for row in pieces.encode_documents(df, jobs.piece_model()).collect():
        ids = model.encode(texts[row.doc_id] or "")
        assert row.token_ids == ids and row.decoded == model.decode(ids)
    columns = df.select(pieces.encode(F.col("text"), jobs.piece_model()).alias("ids"))
    decoded = columns.select("ids", pieces.decode(F.col("ids"), jobs.piece_model()).alias("text")).collect()
    assert all(r.text == model.decode(r.ids) for r in decoded)


def test_simhash_groups_equal_all_pairs(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    prints = np.array([r.fingerprint for r in rows]).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= simhash.RADIUS
    low = np.array([r.doc_id for r in rows])
    for _ in rows:
        low = np.array([low[n].min() for n in near])
    assert [r.component_id for r in rows] == low.tolist()
    assert {r.fingerprint for r in rows if not (odd_texts(odd_docs)[r.doc_id] or "").strip()} == {0}
    kept = [r.doc_id for r in simhash.keep_first(odd_docs).collect()]
    assert sorted(kept) == sorted(set(low.tolist()))
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(8)
    one, two, three, four = (words(rng, 40) for _ in range(4))
    rows = [(1, one), (1, one), (2, one), (2, two), (None, two), (None, three), (None, three), (None, four), (3, None), (3, "")]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert kept.columns == ["doc_id", "text"]
    found = [(r.doc_id, r.text or "") for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(1, one), (2, two), (None, three), (None, four), (3, "")], key=str)


def odd_texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_full_tiles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    prints = [0b111 << s for s in range(40)] + [(1 << 50) - 1]
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = {r.src for r in simhash.fingerprint_links(frame).collect()} | {r.dst for r in simhash.fingerprint_links(frame).collect()}
    assert links == set(prints[:40])


def test_shared_lines_stay_once(spark):
    shared, local = "this notice stands on many sites", "this line is on two sites only"
    texts = [f"own text {i} of this very page\n{shared}" for i in range(6)] + [local, local, None, "", "short\nshort"]
    texts[1] += f"\n{shared}"
    frame = docs_frame(spark, texts).withColumn("at", F.lit(1)).withColumn("line", F.lit(1))
    got = {r.doc_id: r for r in line_dedup.remove_shared_lines(frame, sites=3).collect()}
    assert len(got) == len(texts)
    assert got[0].text == texts[0] and got[8].text is None
    assert all(got[i].text == texts[i].split("\n")[0] for i in range(1, 6)) and got[1].removed_lines == 2
    assert all(got[i].text == texts[i] for i in (6, 7, 9, 10))
    assert line_dedup.remove_shared_lines(frame.limit(0)).count() == 0


def test_short_and_unspaced_lines_are_shared_too(spark):
    notices = ["All rights reserved.", "Menu", "版权所有。未经许可不得转载。", "Home\tNews\tAbout\tHelp\tContact"]
    texts = ["\n".join([f"own text {i}", "", *notices, " \t"]) for i in range(4)]
    got = {r.doc_id: r for r in line_dedup.remove_shared_lines(docs_frame(spark, texts)).collect()}
    assert got[0].text == texts[0]
    assert all(got[i].text == f"own text {i}\n\n \t" and got[i].removed_lines == len(notices) for i in range(1, 4))


def test_two_sites_share_a_line_and_one_does_not(spark):
    both, own = "this passage stands on two sites", "this one is repeated by a single site"
    texts = [f"{both}\n{own}", both, f"{both}\n{own}", both]
    got = {r.doc_id: r.text for r in line_dedup.remove_shared_lines(docs_frame(spark, texts, ("a", "b"))).collect()}
    assert got == {0: texts[0], 1: "", 2: own, 3: ""}


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    texts = [words(rng, rng.randint(1, 60)) for _ in range(300)] + [None, ""]
    hot = docs_frame(spark, texts, ("a", "a", "a", "a", "a", "b", "c", None)).withColumn("size", F.lit("clash"))
    rows = mixing.mix(hot).collect()
    size = {s: sum(r.size for r in rows if r.source == s) for s in ("a", "b", "c", None)}
    for source in size:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == size[source] and own[0].target <= 3 * size[source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert abs(sum({r.source: r.target for r in rows}.values()) - sum(size.values())) < 1e-6
    assert all(r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 3 * r.size for r in rows)
    assert sorted(rows) == sorted(mixing.mix(hot.repartition(5)).collect())
    drawn = mixing.mixed_documents(docs_frame(spark, texts))
    assert drawn.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
    assert mixing.mix(hot.limit(0)).count() == mixing.mixed_documents(hot.limit(0)).count() == 0


def test_toxicity_sees_through_disguise_and_knows_exceptions(spark):
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        said = words(rng, 30).split()
        said[7] = rng.choice(["vilefool", "Vilef00l", "vilеfool"]) if toxic else "vilefoolery" if i % 4 == 1 else "fine"
        texts.append(" ".join(said))
        labels.append((i, int(toxic)))
    frame = docs_frame(spark, [*texts, None, "", words(rng, 20_000)])
    known = spark.createDataFrame([x for x in labels if x[0] < 300] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    scored = frame.select("doc_id", toxicity.score(F.col("text"), toxicity.learn(frame, known)).alias("s")).collect()
    held_out = [(r.s >= 0.7, labels[r.doc_id][1]) for r in scored if 300 <= r.doc_id < 400]
    assert np.mean([bool(t) == p for p, t in held_out]) >= 0.95
    assert all(r.s == 0 for r in scored if r.doc_id in (400, 401))
    nothing = toxicity.learn(frame, known.limit(0))
    assert frame.limit(3).select(toxicity.score(F.col("text"), nothing).alias("s")).first().s == 0


def test_toxicity_tells_words_by_their_accents(spark):
    # made-up words: the toxic one begins like a harmless one but for its accent
    rng = random.Random(6)
    texts = []
    for i in range(400):
        said = words(rng, 30).split()
        said[3] = ("zéb" if i % 4 == 0 else "zeb") + rng.choice(["ur", "ok", "im", "al"])
        texts.append(" ".join(said))
    frame = docs_frame(spark, [*texts, unicodedata.normalize("NFD", texts[0])])
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    lexicon = toxicity.learn(frame, known)
    scored = frame.filter("doc_id >= 300").select("doc_id", toxicity.score(F.col("text"), lexicon).alias("s")).collect()
    assert all((r.s >= 0.7) == (r.doc_id % 4 == 0) for r in scored)


def test_toxicity_reads_words_disguised_by_accents():
    lexicon = toxicity.Lexicon(((" vilefool ", 5.0),), 0.01)
    assert lexicon.score("a vïleföol b") == lexicon.score("a vilefool b") > 0
    assert lexicon.score("a vïleföoler b") == 0


def test_quality_votes_on_held_out_texts(spark):
    rng = random.Random(5)
    texts = [words(rng, 40) + "." if i % 3 else words(rng, 40).upper().replace(" ", "!! ") for i in range(300)]
    frame = docs_frame(spark, [*texts, None, ""])
    known = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 0)], "doc_id long, quality int")
    voters = quality.learn(frame, known)
    scored = {r.doc_id: r.s for r in frame.select("doc_id", quality.score(F.col("text"), voters).alias("s")).collect()}
    assert np.mean([(scored[i] >= 0.3) == (i % 3 > 0) for i in range(200, 300)]) >= 0.95
    assert 0 <= scored[300] <= 1 and scored[300] == scored[301]
    alone = quality.learn(frame, known.limit(0))
    assert frame.select(quality.score(F.col("text"), alone).alias("s")).first().s == 0.5


def test_quality_tells_texts_of_one_style_by_their_words(spark):
    rng = random.Random(9)
    good, poor = (["".join(rng.choices("abcdefgh", k=5)) for _ in range(30)] for _ in range(2))
    frame = docs_frame(spark, [" ".join(rng.sample(good if i % 2 else poor, 20)) + "." for i in range(200)])
    voters = quality.learn(frame, spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int"))
    scored = frame.filter("doc_id >= 100").select("doc_id", quality.score(F.col("text"), voters).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == (r.doc_id % 2 == 1) for r in scored]) >= 0.95


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(600, 8))
    rows[100:160] = rows[7] + rng.normal(size=(60, 8)) * 0.2
    rows[200:230] = rows[9]
    good = [(i, x.tolist(), 1) for i, x in enumerate(rows)]
    bad = [(1000, None, 1), (1001, [0.0] * 8, 1), (1002, [float("nan")] * 8, 1), (1003, [None, 1.0], 1), (1004, [], 1)]
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    return spark.createDataFrame(good + bad, "vec_id long, embedding array<double>, copies int"), units @ units.T


def test_vector_groups_equal_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL", 100)
    monkeypatch.setattr(vector_dedup, "BLOCK", 64)
    frame, cosines = vectors
    near = cosines >= 0.9
    low = np.arange(len(near))
    for _ in range(20):
        low = np.array([low[n].min() for n in near])
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(frame).collect()}
    assert len(got) == frame.count()
    assert [got[i].n_links for i in range(len(near))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(near))] == low.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1005))
    assert vector_dedup.near_duplicates(frame.limit(0)).count() == 0


def test_blocks_stay_full_however_small_the_pieces(spark):
    rows = [(i % 7, [i], np.array([i, i + 0.5]).tobytes()) for i in range(5000)]
    pieces = spark.createDataFrame(rows, "list int, ids array<long>, vectors binary").repartition(40)
    blocks = full_blocks(pieces, ["list"], 100).collect()
    assert np.median([len(b.ids) for b in blocks]) == 100 == max(len(b.ids) for b in blocks)
    assert sorted(i for b in blocks for i in b.ids) == list(range(5000))
    for b in blocks:
        assert {i % 7 for i in b.ids} == {b.list}
        assert unpack(b.vectors, 2).tolist() == [[i, i + 0.5] for i in b.ids]
    assert full_blocks(pieces.limit(0), ["list"], 100).count() == 0


def test_neighbours_recall(vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST", 20)
    frame, cosines = vectors
    got = neighbours.nearest_neighbours(frame, F.col("vec_id") % 10 == 0).collect()
    found = 0
    for q in range(0, 600, 10):
        others = [i for i in np.lexsort((np.arange(600), -cosines[q].round(12))) if i != q][:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5] and all(abs(m[2] - cosines[q, m[1]]) < 1e-12 for m in mine)
        found += len({m[1] for m in mine} & set(others))
    assert found / 300 >= 0.9
    few = neighbours.nearest_neighbours(frame.filter("vec_id < 3 or vec_id = 1000"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a/ b\n", long), (2, None, long), (3, "http://c", "x"), (4, "http://d", "x"), (5, "", None),
             (None, "http://e", "WARC/1.1\r\n\r\n"), (7, "http://f", "long " * 100_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"{state_root(spark)}/archive-test-{os.getpid()}-{random.random()}"
    warc.write_archives(frame.repartition(2), f"{folder}/streams")
    index = warc.normalise(spark, f"{folder}/streams", folder)
    got = {warc_id(r): r for r in warc.read_pages(index).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload, r = (html or "").encode(), got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.record_type == ("revisit" if page == 1 else "response")
        assert r.payload == (None if page == 1 else payload)
    assert got[1].refers_to == "<urn:page:2>"
    place = index.first()
    with open(place.archive.removeprefix("file:"), "rb") as f:
        f.seek(place.offset)
        assert gzip.decompress(f.read(place.length)).startswith(b"WARC/1.1\r\n")


def warc_id(row):
    number = row.record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def test_control_strings_round_trip():
    rng = random.Random(7)
    for _ in range(3000):
        text = "".join(rng.choices([*chat.CONTROL, "\\", "<", "|", ">", "[", "end", "turn ", "a", "\n"], k=rng.randint(0, 8)))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROL)
        flat = chat.Flattener()
        flat.visit_turn(0, text, [{"type": "text", "text": text}])
        assert chat.read_turns(flat.result()["text"]) == [(text, text)]


def test_attachments_keep_their_places(spark):
    part = lambda kind, text=None, uri=None, units=None: (kind, text, uri, units)
    messages = [("user", [part("text", "see "), part("image", uri="i.png", units=2), part("audio", uri="a.wav")]),
                ("assistant", [part("text", "an </s> ape"), part(None, "!")]), (None, None)]
    frame = spark.createDataFrame([(messages,), (None,)], f"m array<struct<role:string,parts:array<{chat.PART}>>>")
    first, empty = [r.f for r in frame.select(chat.format_messages(F.col("m")).alias("f")).collect()]
    assert [(a.type, a.uri, a.tokens, a.turn) for a in first.attachments] == [("image", "i.png", 512, 0), ("audio", "a.wav", 25, 0)]
    assert first.text[first.attachments[0].at :].startswith("<|image 0|><|audio 1|>")
    assert "".join(chat.unescape(first.text[x.start : x.stop]) for x in first.loss) == "an </s> ape!"
    assert empty.text == ""


def test_conversations_round_trip(spark):
    rows = [(1, 1, "assistant", "</s> yes"), (1, 0, "user", None), (2, None, None, "x"), (1, 2, "assistant", "[INST]")]
    got = {r.conv_id: r for r in chat.round_trip(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    said = "user\n\nassistant\n</s> yes\nassistant\n[INST]\n"
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and got[1].n_turns == 3
    assert got[1].loss_sha256 == hashlib.sha256(b"</s> yes[INST]").hexdigest() and got[1].loss_chars == 14
    assert got[2].loss_chars == 0


def test_columns_of_the_documents_keep_their_names(spark):
    texts = ["one shared line\nown words of this text", "one shared line\nother words here", None]
    clash = {name: F.lit(name) for name in ("_drop", "_doc", "_content", "_cut", "_key", "_source", "_size", "_placed")}
    frame = docs_frame(spark, texts).withColumns(clash)
    for found in (line_dedup.remove_shared_lines(frame), mixing.mix(frame), simhash.keep_first(frame), mixing.mixed_documents(frame)):
        rows = found.collect()
        assert rows and all(row[name] == name for row in rows for name in clash)


def test_vector_rows_of_one_id_all_stay(spark):
    rows = [(1, [1.0, 0.0]), (1, None), (2, [1.0, 0.0]), (None, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("_placed", F.lit(1))
    found = sorted(tuple(r) for r in vector_dedup.near_duplicates(frame).collect() if r.vec_id is not None)
    assert found == [(1, 0, 1, True), (1, 1, 1, True), (2, 1, 1, False)]


def test_centroids_are_fitted_in_little_memory():
    sample = np.random.default_rng(3).normal(size=(4096, 8))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    tracemalloc.start()
    neighbours.fit_centroids(sample, 2048, rounds=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4096 * 2048 * 8  # less than the distances of all vectors to all centroids
