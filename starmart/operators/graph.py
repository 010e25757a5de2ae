"""Connected components of an undirected graph held as DataFrames.

The edges are rewritten until every component is a star around its smallest id:
first each vertex hands its larger neighbours to the smallest vertex it knows,
then its smaller ones. Path lengths shrink geometrically, so a chain of any
length needs a number of rounds that grows with the logarithm of its length.
The loop ends when a round changes nothing; there is no limit on the rounds.

A vertex with very many neighbours is spread over ``SALTS`` join keys. Every
round is cut off with ``checkpoint()``, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.sinks import ensure_checkpoint_dir

SALTS = 8


def _lowest_neighbour(pairs: DataFrame) -> DataFrame:
    """The smallest ``other`` of each ``node``, once for every salt."""
    return pairs.groupBy("node").agg(F.min("other").alias("low")).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )


def _with_lowest(pairs: DataFrame) -> DataFrame:
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("other"), F.lit(SALTS)).cast("int"))
    return salted.join(_lowest_neighbour(pairs), ["node", "salt"])


def component_stars(edges: DataFrame) -> DataFrame:
    """Map each vertex of ``edges`` (``src``, ``dst``) but the smallest of its component to that one.

    Returns ``id`` and ``component``. Self-links and links with a NULL end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = (
        edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("node") != F.col("other")))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or state[0] == 0:
            return pairs.select(F.col("node").alias("id"), F.col("other").alias("component"))
        before = state
        both = pairs.union(pairs.select("other", "node"))
        upward = (
            _with_lowest(both)
            .filter(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.least("low", "node").alias("other"))
            .distinct()
        )
        downward = _with_lowest(upward)
        pairs = (
            downward.filter(F.col("other") != F.col("low"))
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .union(downward.select("node", F.col("low").alias("other")))
            .distinct()
            .checkpoint()
        )


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each vertex ``id`` to ``component``, the smallest id in its component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (either direction).
    """
    stars = component_stars(edges)
    return (
        vertices.select("id")
        .distinct()
        .join(stars, "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
