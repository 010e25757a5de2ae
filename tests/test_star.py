import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import analytics, build, star
from starmart.sources import catalog
from tests.helpers import canon


def test_star_join_keeps_rows_and_revenue(spark, tables_dir):
    typed = jobs.typed_sales(spark, tables_dir)
    fact = star.fact_orders(typed)
    joined = star.star_view(typed)
    a = fact.agg(F.count(F.lit(1)), F.sum("sale_dollar")).first()
    b = joined.agg(F.count(F.lit(1)), F.sum("sale_dollar")).first()
    assert a[0] == b[0]
    assert abs(a[1] - b[1]) < 1e-6
    # each key carries exactly one attribute tuple, so nothing was multiplied
    per_store = joined.groupBy("store_number").agg(
        F.count_distinct(F.struct("store_name", "address", "store_location")).alias("n")
    )
    assert per_store.filter(F.col("n") > 1).count() == 0


def test_catalog_publish_checks_and_sql(spark, tables_dir, scratch):
    published = jobs.catalog_publish(spark, tables_dir).collect()
    assert len(published) == 32
    comments = {(r.table_name, r.column_name): r.comment for r in published}
    assert comments[("store", "store_number")] == "Store identifier"
    assert comments[("orders", "county_number")] is None
    listed = catalog.published_columns(spark).collect()
    assert {(r.table_name, r.column_name, r.data_type) for r in listed} == {
        (r.table_name, r.column_name, r.data_type) for r in published
    }
    check = {(r.table_name, r.column_name, r.expected_type, r.actual_type, r.status) for r in jobs.schema_check(spark, tables_dir).collect()}
    assert check == {
        ("time", "date", "string", "date", "type_mismatch"),
        ("item_price", "date", "string", "date", "type_mismatch"),
        ("orders", "date", "string", "date", "type_mismatch"),
        ("orders", "country_number", "string", None, "missing"),
        ("orders", "county_number", None, "int", "unexpected"),
    }
    n_sales = spark.read.parquet(os.path.join(tables_dir, "liquor_sales.parquet")).count()
    count_row = jobs.orders_row_count_check(spark, tables_dir).first()
    assert count_row.row_count == n_sales
    text = spark.read.text(f"{os.path.dirname(jobs.new_base(spark))}/*/row_count.txt").collect()
    assert {r.value for r in text} == {str(n_sales)}
    sql_rows = spark.sql(analytics.REVENUE_BY_QUARTER_CATEGORY_CATALOG_SQL).collect()
    df_rows = jobs.revenue_by_quarter_category(spark, tables_dir).collect()
    assert canon(sql_rows) == canon(df_rows)


def test_fact_reconciliation_ok(spark, tables_dir):
    rows = jobs.fact_reconciliation(spark, tables_dir).collect()
    assert rows and all(r.status == "ok" for r in rows)
