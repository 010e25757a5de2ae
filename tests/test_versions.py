"""Versions, prices, licences, ranks, cohorts and the ledger on rows made up for the test, with the results written by hand."""

import datetime
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.operators.ranking import ranked_totals
from starmart.plans import assortment, build, ledger, models, versions
from starmart.plans.star import fact_orders
from starmart.schema import SALES_COLUMNS, SALES_SCHEMA
from tests.helpers import canon

DAY = datetime.date


def sales(spark, *lines):
    """Typed sale lines; fields that a line doesn't name are NULL."""
    return spark.createDataFrame([tuple(line.get(c) for c in SALES_COLUMNS) for line in lines], SALES_SCHEMA)


def line(day, store=1, item=7, bottles=1, sale=10.0, name="Old", cost=2.0, retail=3.0):
    return {"date": day, "store_number": store, "item_number": item, "bottles_sold": bottles, "sale": sale,
            "store_name": name, "state_bottle_cost": cost, "state_bottle_retail": retail}


def test_sales_keep_the_version_of_their_day(spark):
    first, later = DAY(2020, 1, 1), DAY(2020, 2, 1)
    rows = sales(
        spark, line(first), line(DAY(2020, 1, 9), bottles=-2, sale=20.0), line(later, name="New", cost=4.0), line(later, name="New", cost=4.0),
        line(None, bottles=None, sale=None), line(first, store=None, item=None),
    )
    base = tempfile.mkdtemp(prefix="versions-")
    star = versions.publish_versions(rows, base)
    assert star.orders.count() == 6
    assert star.stores.select("store_version_key").distinct().count() == star.stores.count() == 2
    assert star.prices.select("item_price_key").distinct().count() == star.prices.count() == 2
    assert canon(versions.sales_by_store_version(star).collect()) == canon([
        (1, first, "Old", None, 2, -1, -10.0, -2.0),
        (1, later, "New", None, 2, 2, 20.0, 8.0),
        (1, None, None, None, 1, None, None, None),
        (None, None, None, None, 1, 1, 10.0, None),
    ])
    again = versions.publish_versions(rows.repartition(3), tempfile.mkdtemp(prefix="versions-"))
    assert canon(again.orders.collect()) == canon(star.orders.collect())
    assert versions.sales_by_store_version(versions.publish_versions(rows.limit(0), tempfile.mkdtemp(prefix="versions-"))).count() == 0


def test_only_lasting_price_changes_count(spark):
    start = DAY(2021, 1, 1)
    day = lambda n: start + datetime.timedelta(days=n)
    # made-up prices: 3 for 30 days, 4 for 40 days, 5 for 10 days only, then 6 until the end
    lines = [line(day(n), retail=3.0, bottles=2) for n in (0, 1, 2, 29)] + [line(day(30), retail=4.0, bottles=5), line(day(57), retail=4.0, bottles=None)]
    lines += [line(day(58), retail=4.0, bottles=100), line(day(70), retail=5.0), line(day(80), retail=6.0), line(day(120), retail=6.0)]
    got = versions.price_change_response(sales(spark, *lines, *lines[:1], line(None), line(day(3), item=None))).collect()
    # of the days 2 to 29 two lines sold two bottles each; of the days 30 to 57 one sold five
    assert [tuple(r) for r in got] == [(7, day(30), 3.0, 4.0, 4, 5, 0.25)]
    assert versions.price_change_response(sales(spark)).count() == 0


def test_licence_that_began_last_counts(spark):
    licences = [(1, 1, "A", DAY(2019, 1, 1), None), (2, 1, "B", DAY(2020, 1, 1), DAY(2020, 2, 1)), (3, 1, "C", DAY(2020, 1, 1), DAY(2020, 2, 1))]
    register = spark.createDataFrame(licences, "license_id bigint, store_number bigint, holder string, valid_from date, valid_to date")
    rows = sales(spark, line(DAY(2018, 1, 1)), line(DAY(2020, 1, 31)), line(DAY(2020, 2, 1)), line(None), line(DAY(2020, 2, 1), store=9))
    base = tempfile.mkdtemp(prefix="licences-")
    got = versions.license_audit(fact_orders(rows), register, base)
    assert canon(got.select("store_number", "license_id", "status", "lines").collect()) == canon(
        [(1, None, "unlicensed", 1), (1, 3, "licensed", 1), (1, 1, "licensed", 1), (1, None, "unknown", 1), (9, None, "unlicensed", 1)]
    )
    assert spark.read.parquet(f"{base}/unlicensed_sales.parquet").count() == 2


def test_items_are_ranked_over_the_whole_table(spark):
    revenue = {1: 50.0, 2: 30.0, 3: 10.0, 4: 10.0, 5: None}
    rows = sales(spark, *[line(None, item=i, sale=s) for i, s in revenue.items()], line(None, item=None, sale=1000.0))
    got = sorted(tuple(r) for r in assortment.item_abc_classes(fact_orders(rows)).collect())
    assert got == [(1, 50.0, 1, 0.5, "A"), (2, 30.0, 2, 0.8, "A"), (3, 10.0, 3, 0.9, "B"), (4, 10.0, 4, 1.0, "B"), (5, 0.0, 5, 1.0, "C")]
    nothing = assortment.item_abc_classes(fact_orders(sales(spark, line(None, sale=None)))).collect()
    assert [tuple(r) for r in nothing] == [(7, 0.0, 1, None, "C")]


def test_positions_run_on_over_ranges(spark):
    values = random.Random(5).choices(range(100), k=3000)
    frame = spark.createDataFrame(list(enumerate(values)), "id long, v long")
    rows = ranked_totals(frame, [F.desc("v"), F.asc("id")], "v").orderBy("position").collect()
    order = sorted(enumerate(values), key=lambda x: (-x[1], x[0]))
    assert [(r.id, r.v) for r in rows] == order and [r.position for r in rows] == list(range(1, 3001))
    assert all(r.total_before == sum(v for _, v in order[:i]) and r.total == sum(values) for i, r in enumerate(rows) if i % 97 == 0)


def test_backtest_uses_no_later_sales(spark):
    monday = DAY(2022, 12, 5)
    weekly = [line(monday - datetime.timedelta(weeks=w), bottles=2) for w in range(1, 53)]
    ahead = [line(monday, bottles=3), line(monday, store=5), line(monday + datetime.timedelta(days=8), bottles=None)]
    fact = fact_orders(sales(spark, *weekly, *ahead))
    got = sorted(tuple(r) for r in models.store_item_backtest(fact, "2022-12-05").collect())
    expected = [(3, 2), (0, 3), (0, 0), (0, 0)]
    assert [(r[3], r[4]) for r in got] == expected and all(abs(r[5] - 2) < 1e-9 for r in got)
    assert [r[6] for r in got] == [1.0, 9.0, 0.0, 0.0]
    quality = {r.estimate: (round(r.squared_error, 6), round(r.bias, 6)) for r in models.backtest_quality(models.store_item_backtest(fact, "2022-12-05")).collect()}
    assert quality == {"baseline": (10.0, 2.0), "forecast": (13.0, 5.0)}


def test_ledger_compares_only_lines_that_share_a_number(spark):
    # made-up lines: a copy, a different line with the same number, one of its own, two without a number
    found = [("1", "a"), ("1", "a"), ("1", "b"), ("2", "a"), (None, "a"), (None, "a")]
    sales = spark.createDataFrame(found, "invoice_number string, store_name string")
    empty = {c: F.lit(None).cast("string") for c in SALES_COLUMNS if c not in sales.columns}
    merged = ledger.merged_lines(sales.withColumns(empty).withColumn("received_at", F.lit("2023-01-02").cast("date")))
    got = sorted((r.invoice_number or "", r.store_name, r.copies) for r in merged.collect())
    assert got == [("", "a", 1), ("", "a", 1), ("1", "a", 2), ("1", "b", 1), ("2", "a", 1)]
    # the grouping of whole lines stands over the choice of lines that share their number
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [invoice_number") < plan.index("Join LeftSemi") < plan.index("Join LeftAnti")
