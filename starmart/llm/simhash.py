"""Near-duplicate texts by SimHash, with every pair of fingerprints accounted for.

Fingerprints that differ in at most ``RADIUS`` bits also differ by at most that much in
their population counts, and in the sum over the counts of their four quarters. Equal
counts make a tile; only tiles whose counts are near enough are compared, whole tile
against whole tile, by exclusive-or and bit counts. No pair within the radius is missed.

Copies share a fingerprint and are one entry in a tile. A tile holds at most about
``TILE`` entries; beyond that its entries are spread over several.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import unused
from starmart.llm.groups import star_links
from starmart.operators.graph import component_stars
from starmart.sources.sinks import ensure_checkpoint_dir

WORDS = 3
RADIUS = 3
TILE = 4096
#: Rows of a tile that are compared with another tile at a time.
ROWS = 64
SEED = 42
QUARTERS = 4


def text_fingerprint(text: str, words: int = WORDS) -> int:
    """SimHash of the text's word shingles, repeats included, as a signed 64-bit number.

    A-Z are lower-cased; words end at ASCII white space. With fewer words than a shingle
    takes, all of them make one shingle; without any the fingerprint is zero.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    runs = [found[i:] for i in range(min(words, len(found)))]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*runs)), itertools.repeat(SEED)), dtype="<u8"
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), TILE):
        part = hashes[at : at + TILE]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = WORDS) -> Column:
    """``text_fingerprint`` of a column; NULL counts as an empty text."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), words) for t in texts], type=pa.int64())

    return fingerprints(F.coalesce(text, F.lit("")))


def _near_counts(radius: int) -> list[tuple[int, ...]]:
    """Differences of quarter counts that add up to the radius at most; one of each opposite two."""
    steps = itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
    return [s for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]


def _tiles(prints: DataFrame) -> DataFrame:
    """Tiles of fingerprints: ``counts`` (population counts of the quarters), ``slice``, ``prints``."""
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(65535))) for i in range(QUARTERS)]
    counted = prints.select("fingerprint", F.array(*quarter).alias("counts"))
    # at most 17**4 rows, however many fingerprints there are
    slices = counted.groupBy("counts").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("slices"))
    return (
        counted.join(F.broadcast(slices), "counts")
        .groupBy("counts", F.pmod(F.xxhash64("fingerprint"), "slices").alias("slice"))
        .agg(F.collect_list("fingerprint").alias("prints"))
    )


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct ``fingerprint`` values within the radius."""
    tiles = _tiles(prints).checkpoint()
    steps = F.array(*[F.array(*map(F.lit, s)) for s in _near_counts(radius)])
    near = tiles.withColumn("step", F.explode(steps)).select(
        F.zip_with("counts", "step", lambda a, b: a + b).alias("counts"),
        F.aggregate("step", F.lit(0), lambda a, b: a + F.abs(b)).alias("apart"),
        F.col("slice").alias("slice_a"),
        F.col("prints").alias("a"),
    )
    pairs = near.join(tiles, "counts").filter((F.col("apart") > 0) | (F.col("slice_a") <= F.col("slice")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
            for a, b in zip(batch["a"], batch["b"]):
                every, b = a.values.to_numpy(), b.values.to_numpy()
                # some rows at a time: near copies can make a tile in which nearly all pairs are links
                for at in range(0, len(every), ROWS):
                    a = every[at : at + ROWS]
                    i, j = np.nonzero(np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= radius)
                    differ = a[i] != b[j]
                    if differ.any():
                        found.append(star_links(a[i[differ]], b[j[differ]]))
            src, dst = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])

    return pairs.select("a", F.col("prints").alias("b")).mapInArrow(compare, "src long, dst long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, radius: int = RADIUS
) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id of the
    group. Empty and NULL texts have fingerprint zero and form a group like any other.
    Repeated rows are returned as often as they occur; a row without an id keeps NULL as its
    id and takes the group's id, which is NULL if no row of the group has one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), words).alias("fingerprint")).checkpoint()
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    stars = component_stars(fingerprint_links(firsts, radius)).withColumnRenamed("id", "fingerprint")
    rooted = firsts.join(stars, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id").checkpoint()
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, or any if none has one.

    Ids need not be unique: rows are told apart by their text as well, and of rows that repeat
    both one stays.
    """
    # never NULL as a whole, and larger without an id than with any
    key = F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.xxhash64(text), F.xxhash64(F.lit(1), text))
    own = unused(docs, "_key")
    keyed = docs.withColumn(own, key)
    firsts = near_duplicates(keyed, own, text).select(F.col("component_id").alias(own)).distinct()
    return keyed.join(firsts, own, "left_semi").dropDuplicates([own]).drop(own)
