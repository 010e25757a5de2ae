"""Approximate aggregates and sampling with stated error bounds.

All run as ordinary grouped aggregates (sketch buffers are merged map-side), so a
hot group never gathers its raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct-count sketch. At 1% a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01

# percentile_approx accuracy: the rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, keys: list[str], value: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``value`` per group, as a double."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))


def approx_quantiles_per_group(
    df: DataFrame,
    keys: list[str],
    value: str,
    quantiles: dict[str, float],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact group size ``n`` and approximate quantiles of ``value`` per group."""
    probs = list(quantiles.values())
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, key: str, min_share: float, out: str) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows with non-NULL ``key``, with their counts.

    A grouped count with map-side combining is one pass with memory per distinct
    key; its counts are exact, which is within any stated estimation error. The
    total is one scalar count.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))
    total = df.filter(F.col(key).isNotNull()).count()
    return counts.filter(F.col(out) >= F.lit(min_share * total))


def stratified_sample(df: DataFrame, rate: float, seed: int, hash_cols: list[str] | None = None) -> DataFrame:
    """Bernoulli sample at ``rate`` where each row's draw is a hash of its values, its copy number and ``seed``.

    Every stratum (any grouping of the rows) is sampled at the same rate, so each
    is represented in proportion. The draw depends only on the row's content and
    the seed, never on partitioning or order, so the same seed gives the same rows
    on any cluster.
    """
    cols = hash_cols or df.columns
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_copy"))
    u = (F.abs(h % F.lit(1_000_000_007)).cast("double")) / F.lit(1_000_000_007.0)
    return copies.filter(u < F.lit(rate)).select(*df.columns)
