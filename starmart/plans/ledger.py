"""One ledger of all sale lines, from the staged history and the CSV deliveries together."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.relational import BROADCAST_BYTES, sized_broadcast
from starmart.plans.star import fact_orders
from starmart.schema import SALES_COLUMNS
from starmart.sources.csv_bodies import effective_files, kept_records, quarantined_records, scan_once
from starmart.sources.sinks import write_parquet_overwrite
from starmart.sources.staged import type_sales


def merged_lines(lines: DataFrame) -> DataFrame:
    """Lines delivered repeatedly as one row each, with ``copies`` and ``first_received``.

    ``lines`` has the 24 typed sale fields and ``received_at``. Lines with an invoice number are the
    same if they agree in all fields. Lines without one can't be told apart by it, so each stays a
    row of its own: they are never grouped, and so never gathered in one task.

    Only lines that share their number with another line can be copies. A count of the numbers' hashes
    finds them, and whole lines are shuffled and compared among them alone.
    """
    number = F.when(F.col("invoice_number").isNotNull(), F.xxhash64("invoice_number"))
    lines = lines.withColumn("_number", number)
    shared = (
        lines.filter(F.col("_number").isNotNull()).groupBy("_number").agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1).select("_number")
    )
    # a hash takes eight bytes, and over three times as many as the text that is measured
    shared = sized_broadcast(shared, 3 * BROADCAST_BYTES)
    compared = lines.join(shared, "_number", "left_semi").groupBy(*SALES_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received")
    )
    single = lines.join(shared, "_number", "left_anti").select(
        *SALES_COLUMNS, F.lit(1).cast("long").alias("copies"), F.col("received_at").alias("first_received")
    )
    return compared.union(single)


def sales_ledger(staged: DataFrame, files: DataFrame, base: str) -> DataFrame:
    """Write the ledger of the staged extract and the effective deliveries under ``base``, and read it back.

    Amounts of returns are negative. Malformed records of the deliveries are written beside it.
    """
    base = base.rstrip("/")
    scanned = scan_once(files, keep=["received_at"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet_overwrite(quarantined_records(scanned), f"{base}/_quarantine")
        delivered = kept_records(scanned, ["received_at"]).join(effective_files(files), "file_name", "left_semi")
        columns = [*SALES_COLUMNS, "received_at"]
        lines = type_sales(staged, keep=["received_at"]).select(columns).union(delivered.select(columns))
        merged = fact_orders(merged_lines(lines), keep=["copies", "first_received"])
        signed = F.when(F.col("bottles_sold") < 0, -F.col("sale_dollar")).otherwise(F.col("sale_dollar"))
        fields = [c for c in merged.columns if c not in ("copies", "first_received")]
        told = merged.withColumn("sale_dollar", signed).select(*fields, "copies", "first_received")
        write_parquet_overwrite(told, f"{base}/sales_ledger.parquet")
    finally:
        scanned.unpersist()
    return staged.sparkSession.read.parquet(f"{base}/sales_ledger.parquet")
