"""Words that belong together: the phrases of each language that are strongest for their parts' counts.

A phrase's score compares its count with the counts of the two parts it can be cut into; the
cut that speaks least for it counts. A phrase that mostly occurs inside a longer one gives way
to that one.

The phrases grow from pairs of words, the most promising first. No phrase is more frequent
than the pair it starts with, so the counts of that pair and of its first word bound the score
of all that can grow from it. Pairs are grown down to a bound; this gives the score of the last
phrase that is wanted, and pairs whose bound is lower need not grow. Equal scores do.

A round is one pass over all texts, in which tasks count the phrases around the pairs to be
grown. They know these by a filter of fixed size. What it lets through by mistake is counted
exactly like the rest, so the filter changes the work and never the result.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.sinks import ensure_checkpoint_dir

LEAST = 30
TOP = 2000
LONGEST = 4
#: Percent of a phrase's occurrences inside one longer phrase from which it gives way.
COVERED = 80
SCALE = 2_000_000
#: Pairs of each language that are grown at first, for each phrase that is wanted.
AHEAD = 8
#: Bits of a filter, as a power of two.
FILTER_BITS = 26
#: Phrases that a task counts before it passes them on.
KEPT_COUNTS = 300_000
SEED = 42

#: Lower case for A-Z, and a full stop for each mark that ends a piece. No word has one.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9)
STOP = b"."
#: Bytes of a text that are read at a time, up to the end of a piece.
BLOCK = 1 << 20


class Filter:
    """A set of phrases as bits. It knows all its members, and takes few others for one."""

    def __init__(self, phrases: DataFrame):
        self.shift = 64 - FILTER_BITS
        place = F.shiftrightunsigned(F.xxhash64("lang", "phrase"), self.shift)
        blocks = phrases.groupBy(F.bitmap_bucket_number(place + 1).alias("block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits")
        )
        self.bits = np.zeros(2**FILTER_BITS // 8, dtype=np.uint8)
        for row in blocks.toLocalIterator():  # at most 2**FILTER_BITS bits
            at = (row.block - 1) * len(row.bits)
            self.bits[at : at + len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(self.shift)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _hashes(phrases: list[bytes], lang: str) -> np.ndarray:
    """The hash of language and phrase, as Spark's ``xxhash64`` gives it."""
    seed = itertools.repeat(xxhash.xxh64_intdigest(lang.encode(), SEED))
    return np.fromiter(map(xxhash.xxh64_intdigest, phrases, seed), dtype=np.uint64, count=len(phrases))


def _blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, with a full stop after each piece."""
    text, at = text.translate(LETTERS), 0
    while at < len(text):
        end = text.find(STOP, at + BLOCK) + 1 or len(text)
        yield text[at:end].replace(STOP, b" . ").split()
        at = end


def _counted(texts: DataFrame, find: Callable[[str, list[bytes]], Iterable[bytes]]) -> DataFrame:
    """Exact counts (``lang``, ``phrase``, ``f``) of what ``find`` finds in the words of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, kept = defaultdict(Counter), 0
        for lang, text in (row for batch in batches for row in zip(batch["lang"], batch["text"])):
            lang = lang.as_py()
            for words in _blocks(text.as_py().encode()):
                counter = counts[lang]
                kept -= len(counter)
                counter.update(find(lang, words))
                kept += len(counter)
                if kept > KEPT_COUNTS:
                    yield from batches_of(counts)
                    counts.clear()
                    kept = 0
        yield from batches_of(counts)

    def batches_of(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counter in counts.items():
            counter.pop(STOP, None)
            phrases = pa.array(counter.keys(), pa.binary()).cast(pa.string())
            columns = [pa.array([lang] * len(counter), pa.string()), phrases, pa.array(counter.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "f"])

    counted = texts.mapInArrow(count, "lang string, phrase string, f long")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _known_words(frequent: Filter, lang: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and which of them are frequent."""
    hashes = _hashes([*words, STOP], lang)
    return hashes[:-1], frequent.has(hashes[:-1]) & (hashes[:-1] != hashes[-1])


def _pairs_of(frequent: Filter) -> Callable:
    """Pairs of neighbours that are both frequent."""

    def find(lang: str, words: list[bytes]) -> Iterator[bytes]:
        _, known = _known_words(frequent, lang, words)
        return map(b" ".join, itertools.compress(zip(words, words[1:]), (known[:-1] & known[1:]).tolist()))

    return find


def _grown(frequent: Filter, members: DataFrame, parts: bool) -> Callable:
    """Phrases of three words and more around the pairs among ``members``, and with ``parts`` its phrases of three words."""
    growing = Filter(members)
    begins = Filter(members.select("lang", F.substring_index("phrase", " ", 1).alias("phrase")))

    def find(lang: str, words: list[bytes]) -> Iterator[bytes]:
        hashes, known = _known_words(frequent, lang, words)
        first = np.flatnonzero(known[:-1] & known[1:] & begins.has(hashes[:-1]))
        grows = growing.has(_hashes([words[i] + b" " + words[i + 1] for i in first], lang))
        # how many frequent words in a row start at each word
        places = np.arange(len(words))
        run = np.minimum.accumulate(np.where(known, len(words), places)[::-1])[::-1] - places
        for n in range(3, LONGEST + 1):
            starts = [first[grows] - back for back in range(n - 1)]
            if parts and n == 3:
                starts.append(first[growing.has(_hashes([b" ".join(words[i : i + 3]) for i in first], lang))])
            starts = np.unique(np.concatenate(starts))
            starts = starts[starts >= 0]
            for at in starts[run[starts] >= n].tolist():
                yield b" ".join(words[at : at + n])

    return find


def _score(together: Column, left: Column, right: Column) -> Column:
    """``SCALE`` times the count for the sum of the parts' counts, rounded down, in exact numbers of any size."""
    return F.call_function("div", together.cast("decimal(20,0)") * SCALE, (left + right).cast("decimal(20,0)"))


def _part(words: Column | str, start: int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _scored(known: DataFrame) -> DataFrame:
    """All phrases of ``known`` with their lowest-scoring cut: ``score``, ``l``, ``r``.

    A part that is not counted yet is taken for as rare as the phrase, so the score is never too
    low; ``unknown`` has such a part. ``covered`` tells whether the phrase gives way to a longer one.
    """
    phrases = known.withColumn("words", F.split("phrase", " ")).filter(F.size("words") > 1)
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "f", "k", _part("words", 1, F.col("k")).alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"),
    )
    left = known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    l, r = F.coalesce("l", "f"), F.coalesce("r", "f")
    lost = F.when(F.col("l").isNull(), F.col("first")).when(F.col("r").isNull(), F.col("rest"))
    lowest = (
        cuts.join(left, ["lang", "first"], "left")
        .join(right, ["lang", "rest"], "left")
        .groupBy("lang", "phrase", "f")
        .agg(F.min(F.struct(_score(F.col("f"), l, r).alias("score"), "k", l.alias("l"), r.alias("r"))).alias("cut"),
             F.max(lost).alias("unknown"))
    )
    inner = F.array(_part("words", 1, F.size("words") - 1), F.array_join(F.slice("words", 2, F.size("words")), " "))
    longer = (
        phrases.filter(F.size("words") > 2)
        .select("lang", F.explode(inner).alias("phrase"), F.col("f").alias("within"))
        .groupBy("lang", "phrase")
        .agg(F.max("within").alias("within"))
    )
    return lowest.join(longer, ["lang", "phrase"], "left").select(
        "lang", "phrase", "f", "cut.score", "cut.l", "cut.r", "unknown",
        F.coalesce(100 * F.col("within") >= COVERED * F.col("f"), F.lit(False)).alias("covered"),
    )


def _at_rank(rows: DataFrame, value: str, rank: int) -> DataFrame:
    """``lang`` and its ``rank``-th largest ``value``; languages with fewer rows are left out."""
    order = Window.partitionBy("lang").orderBy(F.desc(value))
    ranked = rows.select("lang", value).withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= rank)
    return ranked.filter(F.col("_rank") == rank).drop("_rank")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP, least: int = LEAST) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, with all counts they rest on.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its count), ``l`` and ``r`` (the counts of
    its parts at the cut), ``n`` (all words of the language) and ``score``. Phrases that occur less
    than ``least`` times are left out. Ties go to the more frequent phrase, then to the smaller in
    byte order. NULL texts have no words; a NULL language is ``und``. Repeated rows count each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = _counted(texts, lambda _, found: found).checkpoint()
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    enough = F.col("f") >= least
    known = words.filter(enough)
    frequent = Filter(known)
    pairs = _counted(texts, _pairs_of(frequent)).filter(enough).checkpoint()
    first = known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    bounds = (
        pairs.withColumn("first", F.substring_index("phrase", " ", 1))
        .join(first, ["lang", "first"])
        .select("lang", "phrase", _score(F.col("f"), F.col("l"), F.col("f")).alias("bound"))
        .checkpoint()
    )
    known = known.union(pairs)
    # down to which bound each language's pairs have grown, and are to grow next
    done = sizes.select("lang", F.lit(SCALE).cast("long").alias("done"))
    goal = _at_rank(bounds, "bound", AHEAD * top).withColumnRenamed("bound", "goal")
    parts = None
    while True:
        reach = done.join(goal, "lang", "left").select("lang", "done", F.least("done", F.coalesce("goal", F.lit(0))).alias("goal"))
        growing = bounds.join(reach, "lang").filter((F.col("bound") >= F.col("goal")) & (F.col("bound") < F.col("done")))
        growing = growing.select("lang", "phrase")
        filled = growing if parts is None else growing.union(parts)
        if parts is not None and filled.isEmpty():
            break
        longer = _counted(texts, _grown(frequent, filled, parts is not None)).filter(enough)
        known = known.union(longer).distinct().checkpoint()
        done = reach.select("lang", F.col("goal").alias("done")).checkpoint()
        scored = _scored(known).checkpoint()
        begun = bounds.select("lang", F.col("phrase").alias("pair"), "bound").join(done, "lang").filter(F.col("bound") >= F.col("done"))
        settled = (
            scored.filter(~F.col("covered"))
            .withColumn("pair", F.substring_index("phrase", " ", 2))
            .join(begun, ["lang", "pair"])
            .checkpoint()
        )
        goal = _at_rank(settled.filter(F.col("unknown").isNull()), "score", top).withColumnRenamed("score", "goal")
        wanted = settled.filter(F.col("unknown").isNotNull()).join(goal, "lang", "left")
        parts = wanted.filter(F.col("score") >= F.coalesce("goal", F.lit(0))).select("lang", F.col("unknown").alias("phrase")).distinct()
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    return (
        settled.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= top)
        .join(sizes, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score")
    )
