"""Made-up sales where one store holds a third of all lines, and the large-dimension join path."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from starmart.plans import analytics, star
from starmart.schema import SALES_SCHEMA
from tests.helpers import canon


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up lines: store 1 takes a third; store names drift for some stores.
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        store = 1 if i % 3 == 0 else rng.randint(2, 60)
        day = datetime.date(2020, 1, 1) + datetime.timedelta(days=rng.randint(0, 400))
        item = rng.randint(1, 80)
        name = f"Store {store}" if rng.random() > 0.1 else f"STORE {store}"
        rows.append((
            f"INV-{i:011d}", day, store, name, f"{store} MAIN", "TOWN", f"5{store:04d}", None,
            store % 7, "COUNTY", 1000 + item % 9, f"CAT {item % 9}", item % 5, f"VENDOR {item % 5}",
            item, f"Item {item}", 12, "750", 5.0 + item, 7.5 + item, rng.randint(-2, 12),
            float(rng.randint(1, 300)), 1.5, 0.4,
        ))
    return spark.createDataFrame(rows, SALES_SCHEMA).repartition(6).cache()


def test_shuffle_join_path_equals_broadcast_path(skewed):
    broadcast = star.star_view(skewed)
    shuffled = star.star_view(skewed, broadcast_bytes=0)
    assert canon(broadcast.collect()) == canon(shuffled.collect())
    assert shuffled.count() == skewed.count()


def test_hot_store_reports_match_brute_force(skewed):
    fact = star.fact_orders(skewed)
    got = {(r.store_number, r.date): (r.lines, r.revenue) for r in analytics.daily_store_sales(fact).collect()}
    want = {}
    for r in fact.collect():
        lines, revenue = want.get((r.store_number, r.date), (0, 0.0))
        want[(r.store_number, r.date)] = (lines + 1, revenue + r.sale_dollar)
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-6 for k in want)
    running = analytics.store_running_revenue(fact).filter(F.col("store_number") == 1).orderBy("date").collect()
    total = 0.0
    for r in running:
        total += r.day_revenue
        assert abs(r.cumulative_revenue - total) < 1e-6
