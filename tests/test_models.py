import math
import os

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.approx import stratified_sample
from starmart.operators.graph import connected_components
from starmart.plans import models


def test_connected_components_brute_force(spark):
    # Made-up graph: a chain, a star, an isolated vertex.
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (10, 12), (10, 13), (20, 20)]
    verts = sorted({v for e in edges for v in e} | {30})
    got = {r.id: r.component for r in connected_components(
        spark.createDataFrame([(v,) for v in verts], "id int"),
        spark.createDataFrame(edges, "src int, dst int"),
    ).collect()}
    parent = {v: v for v in verts}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {v: find(v) for v in verts}


def test_store_components_laws(spark, tables_dir):
    typed = jobs.typed_sales(spark, tables_dir)
    comps = models.store_address_components(typed).collect()
    stores = {r.store_number for r in typed.filter("store_number IS NOT NULL").select("store_number").distinct().collect()}
    assert {r.store_number for r in comps} == stores
    assert all(r.component_id <= r.store_number for r in comps)
    sizes = {}
    for r in comps:
        sizes[r.component_id] = sizes.get(r.component_id, 0) + 1
    assert all(r.component_size == sizes[r.component_id] for r in comps)
    # two stores sharing an address and zip code are in one component
    pairs = (
        typed.filter("store_number IS NOT NULL AND address IS NOT NULL AND zip_code IS NOT NULL")
        .groupBy("address", "zip_code").agg(F.min("store_number").alias("a"), F.max("store_number").alias("b"))
        .collect()
    )
    comp = {r.store_number: r.component_id for r in comps}
    assert all(comp[p.a] == comp[p.b] for p in pairs)


def test_approx_bounds(spark, tables_dir):
    fact = jobs.fact(spark, tables_dir)
    est = {r.store_number: r.items_estimate for r in jobs.approx_distinct_items_per_store(spark, tables_dir).collect()}
    exact = {
        r.store_number: r.n
        for r in fact.filter("store_number IS NOT NULL AND item_number IS NOT NULL")
        .groupBy("store_number").agg(F.countDistinct("item_number").alias("n")).collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[s] - exact[s]) <= 0.15 * exact[s] for s in exact)
    within_5 = sum(abs(est[s] - exact[s]) <= 0.05 * exact[s] for s in exact)
    assert within_5 >= 0.99 * len(exact)
    q = jobs.approx_sale_quantiles_by_category(spark, tables_dir).collect()
    vals = {}
    for r in fact.filter("sale_dollar IS NOT NULL").select("category_number", "sale_dollar").collect():
        vals.setdefault(r.category_number, []).append(r.sale_dollar)
    for r in q:
        v = vals[r.category_number]
        assert r.n == len(v)
        for target, p in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert sum(x < p for x in v) <= (target + 0.01) * len(v)
            assert sum(x <= p for x in v) >= (target - 0.01) * len(v)
    top = {r.item_number: r.lines_estimate for r in jobs.approx_top_items(spark, tables_dir).collect()}
    counts = {r.item_number: r.n for r in fact.filter("item_number IS NOT NULL").groupBy("item_number").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    assert {i for i, n in counts.items() if n >= 0.01 * total} <= set(top)
    assert all(counts[i] >= 0.005 * total and abs(top[i] - counts[i]) <= 0.001 * total for i in top)


def test_stratified_sample_bounds_and_reproducible(spark, tables_dir):
    fact = jobs.fact(spark, tables_dir)
    a = stratified_sample(fact, 0.01, seed=7)
    b = stratified_sample(fact.repartition(3), 0.01, seed=7)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert a.exceptAll(fact).count() == 0
    n = {r.store_number: r.n for r in fact.groupBy("store_number").agg(F.count("*").alias("n")).collect()}
    k = {r.store_number: r.k for r in a.groupBy("store_number").agg(F.count("*").alias("k")).collect()}
    for s_, cnt in n.items():
        assert abs(k.get(s_, 0) - 0.01 * cnt) <= 4 * math.sqrt(0.01 * cnt) + 2


def test_forecast_beats_seasonal_naive(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    fact = jobs.fact(spark, tables_dir)
    fc = models.daily_sales_forecast(fact)
    rows = fc.collect()
    assert len(rows) == 92 and all(r.forecast >= 0 for r in rows)
    series = models.daily_revenue_series(fact)
    base = series.select(F.date_add("date", 364).alias("date"), F.col("revenue").alias("base"))
    r = (
        fc.join(series, "date", "left").join(base, "date", "left")
        .agg(
            F.sum(F.abs(F.col("forecast") - F.coalesce("revenue", F.lit(0.0)))).alias("model"),
            F.sum(F.abs(F.coalesce("base", F.lit(0.0)) - F.coalesce("revenue", F.lit(0.0)))).alias("naive"),
        )
        .first()
    )
    assert r.model <= r.naive


def test_category_imputation_held_out_accuracy(spark, tables_dir):
    typed = jobs.typed_sales(spark, tables_dir)
    labeled = typed.filter(F.col("category").isNotNull())
    train, test = labeled.randomSplit([0.8, 0.2], seed=3)
    model = models.category_model(train)
    acc = models.predict_category(model, test).agg(
        F.avg((F.col("predicted_category") == F.col("category")).cast("double"))
    ).first()[0]
    assert acc >= 0.85
    filled = models.category_imputation(typed)
    assert filled.count() == typed.filter(F.col("category").isNull()).count()


def test_demand_forecast_shape(spark, tables_dir):
    out = models.store_item_demand_forecast(jobs.fact(spark, tables_dir)).collect()
    assert out and all(r.forecast_bottles >= 0 and 1 <= r.horizon <= 4 for r in out)
    assert len({(r.store_number, r.item_number, r.week_start) for r in out}) == len(out)


def test_clusters_assign_each_store_to_its_nearest_centre(spark, tables_dir):
    typed = jobs.typed_sales(spark, tables_dir)
    rows = models.store_location_clusters(typed, k=5).collect()
    centres = {r.cluster: (r.center_latitude, r.center_longitude) for r in rows}
    lat0 = sum(r.latitude for r in rows) / len(rows)
    scale = math.cos(math.radians(lat0))

    def dist(r, c):
        return ((r.latitude - c[0]) ** 2 + ((r.longitude - c[1]) * scale) ** 2) ** 0.5

    for r in rows:
        best = min(dist(r, c) for c in centres.values())
        assert dist(r, centres[r.cluster]) <= best + 1e-6


def test_demand_forecast_on_held_out_weeks(spark):
    """Backtest over four held-out weeks, on every pair forecast or sold in them.

    Replenishment needs expected demand, so the checks are squared error (which
    the mean minimises) against the last-week naive forecast, and total bias.
    """
    import datetime

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    fact = jobs.fact(spark, tables_dir)
    as_of = datetime.date(2022, 10, 3)  # a Monday; the four weeks from it are held out
    fc = models.store_item_demand_forecast(fact, as_of=as_of)
    assert {r.week_start for r in fc.select("week_start").distinct().collect()} == {
        as_of + datetime.timedelta(days=7 * i) for i in range(4)
    }
    weekly = (
        fact.filter("store_number IS NOT NULL AND item_number IS NOT NULL AND date IS NOT NULL")
        .groupBy("store_number", "item_number", F.date_trunc("week", "date").cast("date").alias("week_start"))
        .agg(F.coalesce(F.sum("bottles_sold"), F.lit(0)).alias("actual"))
    )
    held = weekly.filter(
        (F.col("week_start") >= F.lit(as_of)) & (F.col("week_start") < F.lit(as_of + datetime.timedelta(days=28)))
    )
    last_week = weekly.filter(F.col("week_start") == F.lit(as_of - datetime.timedelta(days=7))).select(
        "store_number", "item_number", F.col("actual").alias("naive")
    )
    scored = (
        fc.join(held, ["store_number", "item_number", "week_start"], "full")
        .join(last_week, ["store_number", "item_number"], "left")
        .select(
            F.coalesce("forecast_bottles", F.lit(0.0)).alias("f"),
            F.coalesce("actual", F.lit(0)).alias("a"),
            F.coalesce("naive", F.lit(0)).alias("n"),
        )
        .agg(
            F.avg((F.col("f") - F.col("a")) ** 2).alias("model"),
            F.avg((F.col("n") - F.col("a")) ** 2).alias("naive"),
            F.sum("f").alias("forecast_total"),
            F.sum("a").alias("actual_total"),
        )
        .first()
    )
    assert scored.model <= scored.naive
    assert abs(scored.forecast_total - scored.actual_total) <= 0.15 * scored.actual_total


def test_clusters_read_the_sales_once(spark, tables_dir):
    typed = jobs.typed_sales(spark, tables_dir)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    models.store_location_clusters(typed.mapInArrow(counted, typed.schema), k=4).collect()
    assert read.value == typed.count()
