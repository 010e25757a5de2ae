"""Runs that meet: concurrent builds, replaced inputs, restatements without records, stray quotes, long chains."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.approx import stratified_sample
from starmart.operators.graph import connected_components
from starmart.streaming import deliveries
from tests.helpers import canon


def test_concurrent_builds_do_not_disturb_one_another(spark, tables_dir):
    run = (jobs.star_build, jobs.catalog_publish, jobs.orders_row_count_check, jobs.revenue_by_quarter_category_sql)
    with ThreadPoolExecutor(4) as pool:
        audit, columns, counted, report = pool.map(lambda job: job(spark, tables_dir), run)
    assert audit.count() == 8 and columns.count() == 32
    assert counted.first().row_count == spark.read.parquet(f"{tables_dir}/liquor_sales.parquet").count()
    assert canon(report.collect()) == canon(jobs.revenue_by_quarter_category(spark, tables_dir).collect())


def test_replaced_input_gives_new_answers(spark, tables_dir, tmp_path):
    path = str(tmp_path / "liquor_sales.parquet")
    sales = spark.read.parquet(f"{tables_dir}/liquor_sales.parquet")
    sales.write.parquet(path)
    before = {r.category_name for r in jobs.star_join(spark, str(tmp_path)).select("category_name").distinct().collect()}
    shutil.rmtree(path)
    sales.withColumn("category_name", F.concat(F.lit("NEW "), "category_name")).write.parquet(path)
    spark.catalog.refreshByPath(path)
    after = {r.category_name for r in jobs.star_join(spark, str(tmp_path)).select("category_name").distinct().collect()}
    assert {f"NEW {name}" for name in before if name} == after - {None}


def test_restatement_without_records_replaces_what_was_delivered(spark, tables_dir, tmp_path):
    landing = str(tmp_path / "landing")
    first = spark.read.parquet(f"{tables_dir}/sales_drop_files.parquet").filter("revision = 0").limit(1)
    first.write.parquet(landing)
    header = F.regexp_extract("body", r"\A([^\n]*\n)", 1)
    restated = first.withColumns({"file_name": F.replace("file_name", F.lit(".csv"), F.lit("_r1.csv")), "revision": F.lit(1), "body": header})
    restated.write.mode("append").parquet(landing)
    out = str(tmp_path / "out")
    assert deliveries.drop_stream_ingest(spark, landing, out, f"{out}/c1").count() == 0
    assert deliveries.stream_daily_revenue(spark, landing, out, f"{out}/c2").count() == 0


def test_long_chain_is_one_component(spark):
    order = random.Random(9).sample(range(1000), 1000)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    found = connected_components(spark.range(1001), edges)
    assert {(r.component, r.n) for r in found.groupBy("component").agg(F.count("*").alias("n")).collect()} == {(0, 1000), (1000, 1)}


def test_repeated_rows_are_drawn_one_by_one(spark):
    rows = spark.range(300_000).select((F.col("id") % 1000).alias("line"))
    assert abs(stratified_sample(rows, 0.01, 1).count() - 3000) < 221
