"""Structured Streaming jobs over CSV deliveries as they land.

Deliveries land in a folder as Parquet files with the deliveries layout
(file_id, file_name, drop_date, revision, received_at, body), oldest first. Every
job reads that folder with a file stream source, parses bodies with the same
expressions as the batch reader, and keeps its progress in a checkpoint folder,
so a stopped job resumes where it left off with no loss or repetition. Sinks
are written through ``foreachBatch`` with writes that are idempotent per batch
(replacing a snapshot, or replacing the partitions a batch owns), which makes
the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starmart.operators.relational import sized_broadcast
from starmart.plans.star import fact_orders
from starmart.sources.csv_bodies import csv_scan, file_stem, kept_records, quarantined_records, scan_once

DELIVERY_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("drop_date", T.DateType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def delivery_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming frame of deliveries landing in ``landing_dir``, oldest files first.

    A landed file is read by one task. Its deliveries are then dealt out, so that all cores split them.
    """
    return (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
        .repartition(spark.sparkContext.defaultParallelism)
    )


def _run(spark: SparkSession, writer, checkpoint_dir: str) -> None:
    """Process everything available now, in as many micro-batches as the source allows.

    Every batch opens and saves each partition of the state, however little it holds. So a new
    checkpoint gets one partition for each core at most; an old one keeps the number it has.
    """
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), spark.sparkContext.defaultParallelism))
    try:
        # the query takes a copy of the settings as it starts
        query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ---- daily revenue with restatement correction ---------------------------------------------

DAILY_REVENUE_SCHEMA = "date date, lines bigint, bottles bigint, revenue double"


def _effective_daily(contributions: DataFrame) -> DataFrame:
    """Per sale date totals over the contributions of each stem's highest revision."""
    w = Window.partitionBy("file_stem")
    best = contributions.withColumn("_max", F.max("revision").over(w)).filter(F.col("revision") == F.col("_max"))
    return best.filter(F.col("lines") > 0).groupBy("date").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("bottles").cast("bigint").alias("bottles"),
        F.sum("revenue").alias("revenue"),
    )


def stream_daily_revenue(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Totals per sale date, corrected when a restatement supersedes an earlier revision.

    State: a streaming aggregation keeps per (file, sale date) lines, bottles and
    revenue. Every micro-batch receives the full state (complete mode), keeps each
    stem's highest revision, which retracts what a superseded revision
    contributed, and replaces the published per-date table. State grows with
    files x sale dates, not with lines.
    """
    files = delivery_stream(spark, landing_dir, max_files_per_trigger)
    recs = csv_scan(files, keep=["revision"]).select(
        "file_name", "revision", "date", "bottles_sold", "sale", F.lit(1).alias("line")
    )
    # a file counts as a revision even if it holds no records
    arrived = files.select(
        "file_name", "revision", F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("int").alias("bottles_sold"), F.lit(None).cast("double").alias("sale"), F.lit(0).alias("line"),
    )
    contributions = recs.unionByName(arrived).groupBy(
        file_stem("file_name").alias("file_stem"), "file_name", "revision", "date"
    ).agg(
        F.sum("line").cast("bigint").alias("lines"),
        F.sum("bottles_sold").cast("bigint").alias("bottles"),
        F.sum("sale").alias("revenue"),
    )
    target = f"{out_dir.rstrip('/')}/daily_revenue"

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        _effective_daily(snapshot).write.mode("overwrite").parquet(target)

    _run(spark, contributions.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_dir)
    return _read_or_empty(spark, target, DAILY_REVENUE_SCHEMA)


# ---- alerts for stores never seen before ----------------------------------------------------

NEW_STORES_SCHEMA = "store_number int, first_file string, first_received timestamp_ntz, lines bigint"


def stream_new_stores(
    spark: SparkSession,
    landing_dir: str,
    known_stores: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Store numbers in deliveries that are absent from ``known_stores`` (column store_number).

    A stream-static anti-join drops known stores; a streaming aggregation keeps,
    per new store, the earliest (received_at, file_name) and the running line
    count. The known-store set is broadcast only when its measured size allows.
    """
    known = sized_broadcast(known_stores.select("store_number").distinct())
    recs = csv_scan(delivery_stream(spark, landing_dir, max_files_per_trigger), keep=["received_at"])
    fresh = recs.filter(F.col("store_number").isNotNull()).join(known, "store_number", "left_anti")
    per_store = fresh.groupBy("store_number").agg(
        F.min(F.struct("received_at", "file_name")).alias("_first"),
        F.count(F.lit(1)).alias("lines"),
    )
    target = f"{out_dir.rstrip('/')}/new_stores"

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        snapshot.select(
            "store_number",
            F.col("_first.file_name").alias("first_file"),
            F.col("_first.received_at").alias("first_received"),
            "lines",
        ).write.mode("overwrite").parquet(target)

    _run(spark, per_store.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_dir)
    return _read_or_empty(spark, target, NEW_STORES_SCHEMA)


# ---- event-time daily store sales with a watermark ------------------------------------------

WINDOWED_SCHEMA = "store_number int, date date, lines bigint, bottles bigint, revenue double"


def stream_windowed_sales_watermark(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    delay: str = "7 days",
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Daily sales per store over event time (sale date) with a watermark of ``delay``.

    A day is final once the watermark (latest sale date seen minus ``delay``)
    passes its end: it is then emitted once (append mode) and its state dropped.
    Records older than the watermark of the previous micro-batch arrive too late
    and are dropped (Spark filters late rows against the watermark the previous
    batch ended with). Days still open when the input is exhausted are not emitted.
    """
    recs = csv_scan(delivery_stream(spark, landing_dir, max_files_per_trigger))
    events = recs.filter(F.col("date").isNotNull()).withColumn(
        "event_time", F.timestamp_seconds(F.unix_date("date").cast("bigint") * 86400)
    )
    daily = (
        events.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 day"), "store_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("bottles_sold").cast("bigint").alias("bottles"),
            F.sum("sale").alias("revenue"),
        )
    )
    target = f"{out_dir.rstrip('/')}/daily_store_sales"

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "store_number",
            F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / 86400).cast("int")).alias("date"),
            "lines",
            "bottles",
            "revenue",
        )
        out.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    _run(spark, daily.writeStream.outputMode("append").foreachBatch(publish), checkpoint_dir)
    return _read_or_empty(spark, target, WINDOWED_SCHEMA + ", batch bigint").select(
        "store_number", "date", "lines", "bottles", "revenue"
    )


# ---- exactly-once ingest into the orders fact --------------------------------------------------

APPLIED_SCHEMA = "file_name string, file_stem string, revision int"
INGEST_SCHEMA = (
    "file_name string, invoice_number string, date date, store_number int, zip_code string, "
    "county_number int, vendor_number int, item_number int, category_number int, bottles_sold int, "
    "sale_dollar double, volume_sold_liters float, file_stem string"
)


def drop_stream_ingest(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Ingest delivered records into an orders fact partitioned by file stem, exactly once.

    Each micro-batch keeps, per stem, only the highest revision among the batch's
    files and those already applied, and replaces those stems' partitions (dynamic
    partition overwrite). A restatement therefore replaces its earlier revision
    wholly, a late lower revision is ignored, and a replayed batch rewrites
    identical partitions. Applied files are recorded per batch id; malformed
    records go to a quarantine folder per batch id.
    """
    out = out_dir.rstrip("/")
    facts_dir, applied_dir, quarantine_dir = f"{out}/orders", f"{out}/_applied", f"{out}/quarantine"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        meta = batch.select("file_name", file_stem("file_name").alias("file_stem"), "revision")
        applied = _read_or_empty(spark, applied_dir, APPLIED_SCHEMA).select("file_name", "file_stem", "revision")
        best = meta.unionByName(applied).groupBy("file_stem").agg(F.max("revision").alias("revision"))
        winners = meta.join(best, ["file_stem", "revision"], "left_semi")
        scanned = scan_once(batch).persist()
        chosen = kept_records(scanned).join(winners.select("file_name"), "file_name", "left_semi")
        rows = fact_orders(chosen, keep=["file_name"]).withColumn("file_stem", file_stem("file_name"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_stem")
            .parquet(facts_dir)
        )
        quarantined_records(scanned).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        # one small file a batch: each later batch reads them all
        winners.coalesce(1).write.mode("overwrite").parquet(f"{applied_dir}/batch={batch_id}")
        scanned.unpersist()
        batch.unpersist()

    _run(spark, delivery_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(ingest), checkpoint_dir)
    # a restatement without records leaves no partition of its own; what it replaces is no longer read
    applied = _read_or_empty(spark, applied_dir, APPLIED_SCHEMA).select("file_name", "file_stem", "revision").distinct()
    latest = applied.groupBy("file_stem").agg(F.max("revision").alias("revision"))
    valid = applied.join(latest, ["file_stem", "revision"], "left_semi").select("file_name")
    return _read_or_empty(spark, facts_dir, INGEST_SCHEMA).drop("file_stem").join(valid, "file_name", "left_semi")


# ---- lateness of each delivery --------------------------------------------------------------

LATE_LINES_SCHEMA = (
    "file_id bigint, file_name string, revision int, received_at timestamp_ntz, lines bigint, late_lines bigint, max_lag_days int"
)


def late_lines_by_file(files: DataFrame) -> DataFrame:
    """How many of each delivery's lines arrive more than a day after their sale date, and the longest lag.

    A delivery without lines has a row as well.
    """
    lag = F.datediff(F.to_date("received_at"), F.col("date"))
    counted = csv_scan(files, keep=["file_id", "received_at"]).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(lag > 1).alias("late_lines"), F.max(lag).alias("max_lag_days")
    )
    return files.select("file_id", "file_name", "revision", "received_at").join(counted, "file_id", "left").fillna(
        0, ["lines", "late_lines"]
    )


def stream_late_line_monitor(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Report the lateness of each delivery once, as it arrives.

    A delivery is judged by itself, so the stream keeps no state. A batch replaces its own part of
    the report, so one that runs again after a stop repeats nothing.
    """
    out = out_dir.rstrip("/")

    def report(batch: DataFrame, batch_id: int) -> None:
        late_lines_by_file(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _run(spark, delivery_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(report), checkpoint_dir)
    return _read_or_empty(spark, out, LATE_LINES_SCHEMA).drop("batch")
