"""Reports over raw CSV deliveries: manifest, restatement diffs, and the CSV-sourced build."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.build import STAR_SPEC, TableSpec, check_spec, publish_tables
from starmart.schema import SALES_COLUMNS
from starmart.sources.csv_bodies import (
    csv_scan,
    effective_files,
    file_stem,
    kept_records,
    quarantined_records,
    scan_once,
    superseded_flags,
)
from starmart.sources.csv_files import read_deliveries
from starmart.sources.sinks import write_parquet_overwrite


def effective_records(files: DataFrame) -> DataFrame:
    """csv_scan rows of the files that no restatement supersedes."""
    keep = effective_files(files)
    return csv_scan(files.join(keep, "file_name", "left_semi"))


def drop_file_inventory(files: DataFrame) -> DataFrame:
    """One manifest line per delivered file: size, record counts, date range, late lines, superseded."""
    # a cut-off record has no fields, so it has no date either
    per_file = scan_once(files, keep=["drop_date"]).groupBy("file_name").agg(
        F.count_if(~F.col("reason").eqNullSafe("unterminated")).alias("records"),
        F.count("reason").alias("malformed"),
        F.min("date").alias("min_sale_date"),
        F.max("date").alias("max_sale_date"),
        F.count_if(F.datediff(F.col("drop_date"), F.col("date")) > 1).alias("late_records"),
    )
    meta = files.select(
        "file_id", "file_name", "drop_date", "revision", "received_at",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        meta.join(per_file, "file_name", "left")
        .join(superseded_flags(files), "file_name", "left")
        .select(
            "file_id", "file_name", "drop_date", "revision", "received_at", "body_bytes",
            F.coalesce("records", zero).alias("records"),
            F.coalesce("malformed", zero).alias("malformed"),
            "min_sale_date", "max_sale_date",
            F.coalesce("late_records", zero).alias("late_records"),
            "superseded",
        )
    )


def restated_drop_changes(files: DataFrame) -> DataFrame:
    """Lines a restatement removed or added against the first delivery, per stem and invoice.

    Records are compared as whole typed tuples, as multisets per stem: tuples are
    counted per revision and only the count differences are reported, so nothing
    is paired or cross-joined.
    """
    meta = files.select("file_name", file_stem("file_name").alias("file_stem"), "revision")
    restated = (
        meta.groupBy("file_stem")
        .agg(F.max(F.when(F.col("revision") == 0, 1)).alias("r0"), F.max(F.when(F.col("revision") == 1, 1)).alias("r1"))
        .filter((F.col("r0") == 1) & (F.col("r1") == 1))
        .select("file_stem")
    )
    pair_files = meta.filter(F.col("revision").isin(0, 1)).join(restated, "file_stem", "left_semi")
    scanned = csv_scan(files.join(pair_files.select("file_name"), "file_name", "left_semi"), keep=["revision"])
    scanned = scanned.withColumn("file_stem", file_stem("file_name"))
    counts = scanned.groupBy("file_stem", *SALES_COLUMNS).agg(
        F.count_if(F.col("revision") == 0).alias("n0"),
        F.count_if(F.col("revision") == 1).alias("n1"),
    )
    diffs = counts.select(
        "file_stem",
        "invoice_number",
        F.explode(
            F.array(
                F.struct(F.lit("removed").alias("change"), (F.col("n0") - F.col("n1")).alias("d")),
                F.struct(F.lit("added").alias("change"), (F.col("n1") - F.col("n0")).alias("d")),
            )
        ).alias("c"),
    ).filter(F.col("c.d") > 0)
    return diffs.groupBy("file_stem", "invoice_number", F.col("c.change").alias("change")).agg(
        F.sum("c.d").cast("bigint").alias("n")
    )


def build_star_from_csv(files: DataFrame, base: str, spec: Sequence[TableSpec] = STAR_SPEC) -> DataFrame:
    """Publish the tables of ``spec`` from the effective CSV records; return the audit.

    The malformed records of all files are written beside the tables as ``_quarantine``. The
    files are split once for both. A table that can't be built fails before anything is written.
    """
    check_spec(kept_records(scan_once(files)), spec)
    scanned = scan_once(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet_overwrite(quarantined_records(scanned), f"{base.rstrip('/')}/_quarantine")
        typed = kept_records(scanned).join(effective_files(files), "file_name", "left_semi")
        return publish_tables(typed.select(*SALES_COLUMNS), base, spec)
    finally:
        scanned.unpersist()


def build_from_folder(spark: SparkSession, folder: str, base: str, spec: Sequence[TableSpec] = STAR_SPEC) -> DataFrame:
    """Publish the tables of ``spec`` under ``base`` from a folder of CSV files; return the audit.

    Each table replaces its own directory and nothing else is touched. ``..._r1.csv`` files
    replace their first delivery; the order of the files doesn't matter.
    """
    return build_star_from_csv(read_deliveries(spark, folder), base, spec)
