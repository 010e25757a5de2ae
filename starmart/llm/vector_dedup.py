"""Near-duplicate vectors by an exact range join over cells around pivots.

On unit vectors a least cosine is a largest distance. Every vector belongs to the cell of
its nearest pivot. By the triangle inequality a vector can only have a partner in another
cell if it is not much farther from that cell's pivot than from its own: twice the largest
distance at most. There it is entered a second time, as a visitor. Each cell then compares
its own vectors with one another and with its visitors, independently of the others.

Cells travel as blocks of vectors, so a crowded cell is many pairs of blocks and never one
task. Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.groups import star_links
from starmart.llm.vectors import fit_width, full_blocks, has_direction, matrix, pack, unpack, usable
from starmart.operators.graph import component_stars
from starmart.sources.sinks import ensure_checkpoint_dir

LEAST_COSINE = 0.9
#: Vectors for which there is one pivot, and pivots at most. Both change the work, never the result.
CELL = 16_384
PIVOTS = 2048
#: Vectors in a block.
BLOCK = 4096
#: Rounding in distances must not keep a vector from a cell.
SLACK = 1e-9


def _blocks(classes: DataFrame, pivots: np.ndarray, reach: float) -> DataFrame:
    """Blocks of cells: ``cell``, ``own``, ``block`` (smallest id), ``ids``, ``copies``, ``vectors``.

    A visitor is only entered in cells before its own, so that each pair meets once.
    """
    width = pivots.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                ids, copies = part["vec_id"].to_numpy(), part["copies"].to_numpy()
                rows = fit_width(matrix(part["vector"]), width)
                far = np.sqrt(np.maximum(0, 2 - 2 * rows @ pivots.T))
                home = far.argmin(axis=1)
                near = far <= far.min(axis=1, keepdims=True) + 2 * reach + SLACK
                out = []
                for cell in range(len(pivots)):
                    for own, chosen in ((True, home == cell), (False, near[:, cell] & (home > cell))):
                        if chosen.any():
                            out.append((cell, own, ids[chosen], copies[chosen], pack(rows[chosen])))
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(schema.names, row)) for row in out], schema=schema
                )

    schema = pa.schema(
        [("cell", pa.int32()), ("own", pa.bool_()), ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())),
         ("vectors", pa.binary())]
    )
    pieces = classes.mapInArrow(place, "cell int, own boolean, ids array<long>, copies array<long>, vectors binary")
    return full_blocks(pieces, ["cell", "own"], BLOCK).withColumn("block", F.array_min("ids"))


def _compare(pairs: DataFrame, width: int, least: float) -> DataFrame:
    """For each vector of a pair of blocks: ``links`` to vectors of the other, and ``low``, a member of its group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = np.array(row["ids"]), np.array(row["ids_b"])
                near = unpack(row["vectors"], width) @ unpack(row["vectors_b"], width).T >= least
                if row["same"]:
                    near = np.triu(near, 1)
                i, j = np.nonzero(near)
                if not len(i):
                    continue
                counted = (
                    (a, np.bincount(i, np.array(row["copies_b"])[j], len(a))),
                    (b, np.bincount(j, np.array(row["copies"])[i], len(b))),
                )
                members, low = star_links(a[i], b[j])
                ids = np.concatenate([*(ids[n > 0] for ids, n in counted), members])
                links = np.concatenate([*(n[n > 0] for _, n in counted), np.zeros(len(members))]).astype(np.int64)
                lows = np.concatenate([ids[: len(ids) - len(members)], low])
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (ids, links, lows))), ["vec_id", "links", "low"])

    return pairs.mapInArrow(compare, "vec_id long, links long, low long")


def near_duplicates(
    rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", least_cosine: float = LEAST_COSINE
) -> DataFrame:
    """Count each vector's links and name its group.

    Returns a row for every row: ``vec_id``, ``n_links`` (other vectors with at least the least
    cosine), ``component_id`` (smallest id reachable by links, itself included), ``kept`` (whether
    that is its own). Vectors without a direction link with nothing; shorter vectors count as
    filled up with zeros. A row without an id links with nothing and has NULL for its group.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    found = usable(rows, vec_id, vector)
    classes = found.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    count, width = classes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    every = rows.select(F.col(vec_id).cast("long").alias("vec_id"))
    if not count:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.col("vec_id").isNotNull().alias("kept"))
    wanted = min(PIVOTS, math.ceil(count / CELL))
    drawn = classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("vector").toArrow()
    pivots = fit_width(matrix(drawn["vector"].combine_chunks()), width)
    reach = math.sqrt(2 - 2 * least_cosine)
    dealt = classes.repartition(math.ceil(count / BLOCK))
    blocks = _blocks(dealt, pivots, reach).checkpoint()
    own = blocks.filter("own").drop("own")
    other = blocks.select("cell", "own", *[F.col(c).alias(f"{c}_b") for c in ("block", "ids", "copies", "vectors")])
    pairs = own.join(other, "cell").filter(~F.col("own") | (F.col("block") <= F.col("block_b")))
    pairs = pairs.withColumn("same", F.col("own") & (F.col("block") == F.col("block_b"))).drop("own", "cell")
    links = _compare(pairs, width, least_cosine).checkpoint()
    stars = component_stars(links.select(F.col("vec_id").alias("src"), F.col("low").alias("dst")))
    grouped = (
        classes.join(links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(stars.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        .checkpoint()
    )
    placed = found.join(grouped, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.filter(~has_direction(vec_id, vector)).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.lit(0).cast("long"), F.col(vec_id).cast("long").alias("component_id")
    )
    return placed.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
