"""Positions and running totals over a whole table, without gathering it in one task.

The rows are sorted into ranges. Each range numbers and sums its own rows, and starts where the
ranges before it end; only these starts, one row for each range, are summed in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.sinks import ensure_checkpoint_dir


def ranked_totals(df: DataFrame, order_by: list[Column], value: str) -> DataFrame:
    """``df`` with ``position`` (from 1), ``total_before`` (the ``value`` of all rows before) and ``total``.

    ``order_by`` must tell all rows apart, or equal rows share out their positions in any order.
    ``value`` is a whole number or a decimal, so that the sums don't depend on how rows are spread;
    NULL adds nothing.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # written once, so that a row's range can't change between the two readings
    ranged = df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.coalesce(F.sum(value), F.lit(0)).alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "_range",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("_range").orderBy(*order_by)
    earlier = F.coalesce(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        ranged.withColumns({"_at": F.row_number().over(within), "_earlier": earlier})
        .join(F.broadcast(starts), "_range")  # one row for each partition
        .withColumns({"position": F.col("_rows_before") + F.col("_at"), "total_before": F.col("_sum_before") + F.col("_earlier")})
        .select(*df.columns, "position", "total_before", "total")
    )
