"""Models and graph reports: store identity, territories, forecasts and category imputation.

Training and scoring use Spark ML estimators on features built with DataFrame
expressions, so both run distributed; nothing is collected to the driver
except fitted model coefficients.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.sinks import ensure_checkpoint_dir
from starmart.functions.calendar import week_start
from starmart.functions.parsing import parse_decimal
from starmart.operators.graph import connected_components
from starmart.plans.history import store_coordinates


# ---- store identity --------------------------------------------------------------------

def store_address_components(sales: DataFrame) -> DataFrame:
    """Stores linked (transitively) by sharing an exact non-NULL address and zip code.

    Each (address, zip_code) group links its stores to the group's smallest store
    number, which connects the group with one edge per store instead of one per pair.
    """
    located = sales.filter(F.col("store_number").isNotNull()).select("store_number", "address", "zip_code")
    stores = located.select(F.col("store_number").alias("id")).distinct()
    sites = (
        located.filter(F.col("address").isNotNull() & F.col("zip_code").isNotNull())
        .distinct()
    )
    anchors = sites.groupBy("address", "zip_code").agg(F.min("store_number").alias("anchor"))
    edges = sites.join(anchors, ["address", "zip_code"]).select(
        F.col("store_number").alias("src"), F.col("anchor").alias("dst")
    )
    comps = connected_components(stores, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("store_number"),
        F.col("component").alias("component_id"),
        "component_size",
    )


# ---- sales territories ------------------------------------------------------------------

def store_location_clusters(sales: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """K-means territories over each store's map position.

    Longitude is scaled by the cosine of the mean latitude so distances are
    roughly isotropic. Returns each store's position, its cluster, the cluster
    centre and the store's distance to it in kilometres.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    # a row per store is kept, so that the steps below don't read all sales again
    coords = store_coordinates(sales).select("store_number", "latitude", "longitude").checkpoint()
    mean_lat = coords.agg(F.avg("latitude")).first()[0]
    if mean_lat is None:
        return coords.select(
            "store_number", "latitude", "longitude",
            F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("double").alias("center_latitude"),
            F.lit(None).cast("double").alias("center_longitude"),
            F.lit(None).cast("double").alias("distance_km"),
        )
    scale = math.cos(math.radians(mean_lat))
    feats = VectorAssembler(inputCols=["y", "x"], outputCol="features").transform(
        coords.withColumns({"y": F.col("latitude"), "x": F.col("longitude") * scale})
    )
    n_stores = coords.count()
    model = KMeans(
        k=max(1, min(k, n_stores)), seed=seed, initSteps=2, featuresCol="features", predictionCol="cluster"
    ).fit(feats)
    centers = [(i, float(c[0]), float(c[1]) / scale) for i, c in enumerate(model.clusterCenters())]
    spark = sales.sparkSession
    center_df = spark.createDataFrame(centers, "cluster int, center_latitude double, center_longitude double")
    scored = model.transform(feats).select("store_number", "latitude", "longitude", F.col("cluster").cast("int"))
    out = scored.join(F.broadcast(center_df), "cluster")
    km_per_deg = 111.195
    dy = (F.col("latitude") - F.col("center_latitude")) * km_per_deg
    dx = (F.col("longitude") - F.col("center_longitude")) * km_per_deg * scale
    return out.select(
        "store_number", "latitude", "longitude", "cluster", "center_latitude", "center_longitude",
        F.sqrt(dx * dx + dy * dy).alias("distance_km"),
    )


# ---- statewide daily revenue forecast -----------------------------------------------------

def daily_revenue_series(fact: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last sale date, revenue 0 on days without sales."""
    per_day = (
        fact.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.coalesce(F.sum("sale_dollar"), F.lit(0.0)).alias("revenue"))
    )
    bounds = per_day.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.join(per_day, "date", "left").select("date", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def _calendar_features(df: DataFrame, origin) -> DataFrame:
    return df.withColumns({
        "dow": F.dayofweek("date").cast("double"),
        "month": F.month("date").cast("double"),
        "t": F.datediff("date", F.lit(origin)).cast("double") / 365.25,
        "dec_week": F.when((F.month("date") == 12) & (F.dayofmonth("date") >= 15), 1.0).otherwise(0.0),
    })


def _fit_revenue_model(train: DataFrame, origin):
    data = _calendar_features(train, origin).withColumn("label", F.col("revenue") / 1000.0)
    encoder = OneHotEncoder(inputCols=["dow", "month"], outputCols=["dow_v", "month_v"], dropLast=True)
    assembler = VectorAssembler(inputCols=["dow_v", "month_v", "t", "dec_week"], outputCol="features")
    glm = GeneralizedLinearRegression(family="poisson", link="log", maxIter=50, regParam=1e-4)
    return Pipeline(stages=[encoder, assembler, glm]).fit(data)


def _predict_revenue(model, days: DataFrame, origin) -> DataFrame:
    scored = model.transform(_calendar_features(days, origin))
    return scored.withColumn("forecast", F.greatest(F.col("prediction") * 1000.0, F.lit(0.0)))


# Multipliers tried when calibrating forecasts for absolute error on a held-out quarter.
CALIBRATION_GRID = [round(0.3 + 0.05 * i, 2) for i in range(19)]


def daily_sales_forecast(fact: DataFrame, holdout_days: int = 92) -> DataFrame:
    """Forecast statewide daily revenue for the last quarter of the history.

    The horizon is the calendar quarter holding the last sale date; training uses
    only days before it. A Poisson GLM with log link fits revenue (in thousands)
    as trend x weekday x month x late-December effects: a multiplicative model
    that averages out day-to-day noise, non-negative by construction.

    The error measure is absolute (WAPE), which the conditional median minimises;
    on sparse series the median sits below the mean. The model is therefore first
    fitted without the last ``holdout_days`` training days, the multiplier from
    ``CALIBRATION_GRID`` with the lowest WAPE on those days is chosen, and the
    final model, refitted on all training days, is scaled by it.

    Without a dated sale there is no quarter to forecast, and no row.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    series = daily_revenue_series(fact).checkpoint()
    last = series.agg(F.max("date")).first()[0]
    if last is None:
        return series.select("date", F.lit(0.0).alias("forecast"))
    spark = fact.sparkSession
    q_start = F.make_date(F.lit(last.year), F.lit(((last.month - 1) // 3) * 3 + 1), F.lit(1))
    bounds = spark.range(1).select(
        q_start.alias("qs"),
        F.date_sub(F.add_months(q_start, 3), 1).alias("qe"),
        F.date_sub(q_start, holdout_days).alias("vs"),
    ).first()
    train = series.filter(F.col("date") < F.lit(bounds.qs))
    origin = train.agg(F.min("date")).first()[0]

    fit_part = train.filter(F.col("date") < F.lit(bounds.vs))
    valid = train.filter(F.col("date") >= F.lit(bounds.vs))
    scale = 1.0
    if fit_part.limit(1).count() and valid.limit(1).count():
        pre = _predict_revenue(_fit_revenue_model(fit_part, origin), valid, origin)
        errors = pre.agg(
            F.sum("revenue").alias("actual"),
            *[F.sum(F.abs(F.col("forecast") * c - F.col("revenue"))).alias(f"e{i}") for i, c in enumerate(CALIBRATION_GRID)],
        ).first()
        if errors["actual"]:
            best = min(range(len(CALIBRATION_GRID)), key=lambda i: errors[f"e{i}"])
            scale = CALIBRATION_GRID[best]

    model = _fit_revenue_model(train, origin)
    horizon = spark.range(1).select(F.explode(F.sequence(F.lit(bounds.qs), F.lit(bounds.qe))).alias("date"))
    return _predict_revenue(model, horizon, origin).select("date", (F.col("forecast") * scale).alias("forecast"))


# ---- weekly store x item demand ------------------------------------------------------------

def store_item_demand_forecast(
    fact: DataFrame, weeks_ahead: int = 4, lookback_weeks: int = 52, as_of=None, known_pairs: bool = False
) -> DataFrame:
    """Weekly bottles per (store, item) for the ``weeks_ahead`` weeks after the history's last week.

    Store x item demand is sparse and intermittent, so the base rate is the mean
    weekly bottles over a long trailing window (``lookback_weeks``, weeks without
    purchases counting as zero); a short window over-forecasts pairs that just
    happened to sell. The rate is scaled by one statewide seasonal factor: the
    mean weekly total of the target weeks one year earlier over the mean weekly
    total of the lookback window one year earlier (1.0 when that year is missing).
    The forecast so adds up to all sales, those of new pairs included. With
    ``known_pairs`` only pairs of that earlier window count in its target weeks, and
    the forecast adds up to what the pairs it lists will buy.
    Pairs with no purchase in the window are not forecast.

    ``as_of`` (a date) forecasts as if the history ended the day before it, which
    backtests the forecast on weeks whose sales are known.
    """
    if as_of is not None:
        fact = fact.filter(F.col("date") < F.lit(as_of))
    lines = fact.filter(
        F.col("store_number").isNotNull() & F.col("item_number").isNotNull() & F.col("date").isNotNull()
    ).select("store_number", "item_number", week_start("date").alias("week"), "bottles_sold")
    spark = fact.sparkSession
    last_day = fact.agg(F.max("date")).first()[0]
    # The first forecast week is the one after the week holding the last day of history.
    next_week = spark.range(1).select(F.date_add(week_start(F.lit(last_day)), 7).alias("w")).first().w
    lookback_start = F.date_sub(F.lit(next_week), 7 * lookback_weeks)
    horizon_end = F.date_add(F.lit(next_week), 7 * weeks_ahead)

    base = (
        lines.filter((F.col("week") >= lookback_start) & (F.col("week") < F.lit(next_week)))
        .groupBy("store_number", "item_number")
        .agg((F.coalesce(F.sum("bottles_sold"), F.lit(0)) / F.lit(float(lookback_weeks))).alias("base_rate"))
    )
    earlier = lines.withColumn("week", F.date_add("week", 364))
    window = earlier.filter((F.col("week") >= lookback_start) & (F.col("week") < F.lit(next_week)))
    target = earlier.filter((F.col("week") >= F.lit(next_week)) & (F.col("week") < horizon_end))
    if known_pairs:
        pair = ["store_number", "item_number"]
        target = target.join(window.select(*pair).distinct(), pair, "left_semi")
    then, before = (part.agg(F.sum("bottles_sold")).first()[0] for part in (target, window))
    season = 1.0
    if then and before:
        season = (then / weeks_ahead) / (before / lookback_weeks)

    # One row per pair and horizon week; the horizon list is ``weeks_ahead`` long.
    horizons = F.sequence(F.lit(1), F.lit(weeks_ahead))
    return base.select(
        "store_number", "item_number", "base_rate", F.explode(horizons).alias("horizon")
    ).select(
        "store_number",
        "item_number",
        F.date_add(F.lit(next_week), (F.col("horizon") - 1) * 7).alias("week_start"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.col("base_rate") * F.lit(season), F.lit(0.0)).alias("forecast_bottles"),
    )


def store_item_backtest(fact: DataFrame, start: str | date, weeks: int = 4) -> DataFrame:
    """The demand forecast against known sales: the ``weeks`` from ``start``, forecast from earlier dates only.

    One row per week and per pair of store and item that sold before. The baseline expects the
    sales of the week before. Pairs that the forecast leaves out are expected to sell nothing.
    ``backtest_quality`` sums the errors up.
    """
    first = F.lit(start).cast("date")
    lines = fact.filter(F.col("store_number").isNotNull() & F.col("item_number").isNotNull() & F.col("date").isNotNull())
    keys = ["store_number", "item_number", "week_start"]
    pairs = lines.filter(F.col("date") < first).select(*keys[:2]).distinct()
    rows = pairs.withColumn("week_start", F.explode(F.array(*[F.date_add(first, 7 * i) for i in range(weeks)])))
    sold = lines.groupBy(*keys[:2], week_start("date").alias("week_start")).agg(F.sum("bottles_sold").alias("bottles"))
    actual = sold.withColumnRenamed("bottles", "actual_bottles")
    before = sold.select(*keys[:2], F.date_add("week_start", 7).alias("week_start"), F.col("bottles").alias("baseline_bottles"))
    forecast = store_item_demand_forecast(fact, weeks, as_of=start, known_pairs=True).select(*keys, "forecast_bottles")
    told = rows.join(actual, keys, "left").join(before, keys, "left").join(forecast, keys, "left").fillna(
        0, ["actual_bottles", "baseline_bottles", "forecast_bottles"]
    )
    error = lambda estimate: ((F.col(estimate) - F.col("actual_bottles")) ** 2).cast("double")
    return told.select(
        *keys, "actual_bottles", "baseline_bottles", "forecast_bottles",
        error("baseline_bottles").alias("baseline_squared_error"),
        error("forecast_bottles").alias("forecast_squared_error"),
    )


def backtest_quality(backtest: DataFrame) -> DataFrame:
    """One row per estimate (baseline, forecast): its total squared error and its total bias in bottles."""
    totals = F.array(*[
        F.struct(F.lit(name).alias("estimate"), F.col(f"{name}_squared_error").alias("e"),
                 (F.col(f"{name}_bottles") - F.col("actual_bottles")).cast("double").alias("b"))
        for name in ("baseline", "forecast")
    ])
    return backtest.select(F.explode(totals).alias("t")).groupBy("t.estimate").agg(
        F.sum("t.e").alias("squared_error"), F.sum("t.b").alias("bias")
    )


# ---- category imputation --------------------------------------------------------------------

def _category_features(df: DataFrame) -> DataFrame:
    words = F.split(F.lower(F.coalesce(F.col("item_description"), F.lit(""))), r"[^\p{L}\p{N}]+")
    tokens = F.concat(
        F.filter(words, lambda w: w != F.lit("")),
        F.array(
            F.concat(F.lit("vendor="), F.coalesce(F.col("vendor_number").cast("string"), F.lit("?"))),
            F.concat(F.lit("ml="), F.coalesce(parse_decimal("bottle_volume").cast("string"), F.lit("?"))),
        ),
    )
    return df.withColumn("tokens", tokens)


class CategoryModel:
    """A fitted category classifier: the code labels and the feature/naive Bayes pipeline."""

    def __init__(self, labels: list[str], pipeline):
        self.labels = labels
        self.pipeline = pipeline


def category_model(labeled: DataFrame) -> CategoryModel:
    """Fit a multinomial naive Bayes classifier of category from description, vendor and bottle size."""
    data = _category_features(labeled).withColumn("category_s", F.col("category").cast("string"))
    indexer = StringIndexer(inputCol="category_s", outputCol="label", handleInvalid="skip").fit(data)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18)
    nb = NaiveBayes(modelType="multinomial", smoothing=0.1)
    pipeline = Pipeline(stages=[tf, nb]).fit(indexer.transform(data))
    return CategoryModel(list(indexer.labels), pipeline)


def predict_category(model: CategoryModel, df: DataFrame) -> DataFrame:
    """Add predicted_category and confidence (the winning class probability) to ``df``."""
    scored = model.pipeline.transform(_category_features(df))
    label_arr = F.array(*[F.lit(x) for x in model.labels])
    return scored.withColumns({
        "predicted_category": F.element_at(label_arr, F.col("prediction").cast("int") + 1).cast("int"),
        "confidence": F.array_max(vector_to_array(F.col("probability"))),
    })


def category_imputation(sales: DataFrame) -> DataFrame:
    """Sales lines with a missing category code and the code learned from lines that have one.

    Returns each line lacking a category with its description, vendor and bottle
    size, the predicted category code and the classifier's confidence.
    """
    labeled = sales.filter(F.col("category").isNotNull())
    model = category_model(labeled)
    missing = sales.filter(F.col("category").isNull())
    return predict_category(model, missing).select(
        "invoice_number", "date", "item_number", "item_description", "vendor_number", "bottle_volume",
        "predicted_category", "confidence",
    )
