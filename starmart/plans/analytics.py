"""Analyst reports over the published star (fact rows, optionally star-joined).

Each report is one declarative plan: aggregations are hash aggregates with a
map-side partial step, so a store or item holding a large share of all lines is
pre-aggregated before any shuffle. Windows only ever run over already
aggregated rows (per store per day, per category per year, ...), whose
partitions are bounded by the calendar, never by the raw line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import iso_week, iso_year, week_start
from starmart.functions.parsing import parse_decimal
from starmart.plans.star import FACT_CTE, STAR_CTE
from starmart.sources.staged import SALES_TYPED_CTE


def _sum_or_zero(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0))


def revenue_by_quarter_category(star: DataFrame) -> DataFrame:
    """Lines, bottles and revenue per (year, quarter, category_name); NULL is a group value."""
    return star.groupBy("year", "quarter", "category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("bottles_sold").cast("bigint").alias("bottles"),
        F.sum("sale_dollar").alias("revenue"),
    )


def daily_store_sales(fact: DataFrame) -> DataFrame:
    """Lines, bottles, litres and revenue per (store_number, date)."""
    return fact.groupBy("store_number", "date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("bottles_sold").cast("bigint").alias("bottles"),
        F.sum(F.col("volume_sold_liters").cast("double")).alias("liters"),
        F.sum("sale_dollar").alias("revenue"),
    )


def monthly_county_sales(fact: DataFrame) -> DataFrame:
    """Lines, revenue, litres and selling stores per (county_number, year, month)."""
    return (
        fact.withColumns({"year": F.year("date"), "month": F.month("date")})
        .groupBy("county_number", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sale_dollar").alias("revenue"),
            F.sum(F.col("volume_sold_liters").cast("double")).alias("liters"),
            F.countDistinct("store_number").alias("stores"),
        )
    )


def weekly_sales_iso(fact: DataFrame) -> DataFrame:
    """Statewide lines, revenue and trading days per ISO week (Monday start)."""
    return (
        fact.filter(F.col("date").isNotNull())
        .groupBy(week_start("date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sale_dollar").alias("revenue"),
            F.countDistinct("date").alias("days"),
        )
        .select(
            "week_start",
            iso_year("week_start").alias("iso_year"),
            iso_week("week_start").alias("iso_week"),
            "lines",
            "revenue",
            "days",
        )
    )


def top_items_by_category_year(star: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling items by revenue per (year, category_name); ties by item_number."""
    per_item = (
        star.filter(F.col("year").isNotNull() & F.col("item_number").isNotNull())
        .groupBy("year", "category_name", "item_number")
        .agg(
            _sum_or_zero("sale_dollar").alias("revenue"),
            F.min("item_description").alias("item_description"),
        )
    )
    w = Window.partitionBy("year", "category_name").orderBy(F.desc("revenue"), F.asc("item_number"))
    return (
        per_item.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("year", "category_name", F.col("rank").cast("int"), "item_number", "item_description", "revenue")
    )


def vendor_share_by_year(star: DataFrame) -> DataFrame:
    """Each vendor's revenue and share of its year's revenue."""
    per_vendor = (
        star.filter(F.col("year").isNotNull())
        .groupBy("year", "vendor_number")
        .agg(
            _sum_or_zero("sale_dollar").alias("revenue"),
            F.min("vendor_name").alias("vendor_name"),
        )
    )
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return per_vendor.select(
        "year",
        "vendor_number",
        "vendor_name",
        "revenue",
        F.when(year_total != 0, F.col("revenue") / year_total).alias("share"),
    )


def weekend_vs_weekday(star: DataFrame) -> DataFrame:
    """Lines, revenue, trading days and revenue per day for weekends vs weekdays per year."""
    return (
        star.filter(F.col("date").isNotNull())
        .groupBy("year", "weekend")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _sum_or_zero("sale_dollar").alias("revenue"),
            F.countDistinct("date").alias("days"),
        )
        .withColumn("revenue_per_day", F.col("revenue") / F.col("days"))
    )


def store_rank_in_city(star: DataFrame) -> DataFrame:
    """Dense rank of stores by yearly revenue within their city."""
    per_store = (
        star.filter(F.col("year").isNotNull() & F.col("store_number").isNotNull() & F.col("city").isNotNull())
        .groupBy("year", "city", "store_number")
        .agg(_sum_or_zero("sale_dollar").alias("revenue"))
    )
    w = Window.partitionBy("year", "city").orderBy(F.desc("revenue"))
    return per_store.withColumn("rank", F.dense_rank().over(w).cast("int"))


def store_running_revenue(fact: DataFrame) -> DataFrame:
    """Daily revenue per store and its cumulative sum over the store's sale days."""
    per_day = (
        fact.filter(F.col("store_number").isNotNull() & F.col("date").isNotNull())
        .groupBy("store_number", "date")
        .agg(_sum_or_zero("sale_dollar").alias("day_revenue"))
    )
    w = Window.partitionBy("store_number").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative_revenue", F.sum("day_revenue").over(w))


def statewide_moving_average(fact: DataFrame) -> DataFrame:
    """Daily statewide revenue and its trailing seven-calendar-day average (missing days are 0)."""
    per_day = (
        fact.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(_sum_or_zero("sale_dollar").alias("revenue"))
        .withColumn("_day", F.unix_date("date"))
    )
    # A range frame over day numbers counts absent days as zero revenue. The statewide
    # series has one row per calendar day, so the single window partition stays small.
    w = Window.orderBy("_day").rangeBetween(-6, 0)
    return per_day.select("date", "revenue", (F.sum("revenue").over(w) / 7.0).alias("avg_7d"))


def category_yoy_growth(star: DataFrame) -> DataFrame:
    """Revenue per (category_name, year) with the previous year's revenue and growth."""
    per_year = (
        star.filter(F.col("year").isNotNull())
        .groupBy("category_name", "year")
        .agg(_sum_or_zero("sale_dollar").alias("revenue"))
    )
    prev = per_year.select(
        F.col("category_name").alias("_c"),
        (F.col("year") + 1).alias("_y"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = per_year.join(
        prev,
        per_year["category_name"].eqNullSafe(prev["_c"]) & (per_year["year"] == prev["_y"]),
        "left",
    )
    return joined.select(
        "category_name",
        "year",
        "revenue",
        "prev_revenue",
        F.when(F.col("prev_revenue") != 0, F.col("revenue") / F.col("prev_revenue") - 1).alias("growth"),
    )


def sales_rollup_calendar(star: DataFrame) -> DataFrame:
    """Lines and revenue at month, quarter, year and grand-total level in one result.

    Lines are summed by month first, so only the months are expanded to the four levels.
    The grand total has its row even where there are no lines.
    """
    months = star.groupBy("year", "quarter", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sale_dollar").alias("revenue")
    )
    rolled = months.rollup("year", "quarter", "month").agg(
        F.sum("lines").alias("lines"),
        _sum_or_zero("revenue").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    total = star.sparkSession.range(1).select(F.lit(7).cast("long").alias("_gid"))
    rolled = rolled.unionByName(total, allowMissingColumns=True).groupBy("year", "quarter", "month", "_gid").agg(
        F.coalesce(F.max("lines"), F.lit(0)).alias("lines"), F.coalesce(F.max("revenue"), F.lit(0.0)).alias("revenue")
    )
    level = (
        F.when(F.col("_gid") == 0, "month")
        .when(F.col("_gid") == 1, "quarter")
        .when(F.col("_gid") == 3, "year")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "year", "quarter", "month", "lines", "revenue")


MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def category_month_pivot(star: DataFrame) -> DataFrame:
    """Revenue per (year, category_name) with one column per calendar month and a total.

    Conditional aggregation gives the twelve month columns in the same single
    hash aggregate as the total, with no extra pass to discover pivot values.
    """
    month_sums = [
        F.sum(F.when(F.col("month") == m, F.col("sale_dollar"))).alias(MONTH_COLUMNS[m - 1])
        for m in range(1, 13)
    ]
    return (
        star.filter(F.col("year").isNotNull())
        .groupBy("year", "category_name")
        .agg(*month_sums, F.sum("sale_dollar").alias("total"))
    )


def markup_by_category(sales: DataFrame) -> DataFrame:
    """Mean, min and max retail markup over state cost per (category, year)."""
    markup = F.col("state_bottle_retail") / F.col("state_bottle_cost") - 1
    return (
        sales.filter(
            F.col("date").isNotNull()
            & F.col("state_bottle_retail").isNotNull()
            & (F.col("state_bottle_cost") > 0)
        )
        .select("category", F.year("date").alias("year"), markup.alias("markup"))
        .groupBy("category", "year")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("markup").alias("avg_markup"),
            F.min("markup").alias("min_markup"),
            F.max("markup").alias("max_markup"),
        )
    )


def bottle_size_mix(sales: DataFrame) -> DataFrame:
    """Lines, bottles, litres, revenue and revenue share per (year, bottle size)."""
    per_size = (
        sales.filter(F.col("date").isNotNull())
        .select(
            F.year("date").alias("year"),
            parse_decimal("bottle_volume").alias("bottle_ml"),
            "bottles_sold",
            "volume_sold_liters",
            "sale",
        )
        .groupBy("year", "bottle_ml")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("bottles_sold").cast("bigint"), F.lit(0).cast("bigint")).alias("bottles"),
            _sum_or_zero(F.col("volume_sold_liters").cast("double")).alias("liters"),
            _sum_or_zero("sale").alias("revenue"),
        )
    )
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return per_size.withColumn("revenue_share", F.when(year_total != 0, F.col("revenue") / year_total))


def signed_revenue_by_month(sales: DataFrame) -> DataFrame:
    """Gross sales, returns and net revenue per month; a return is a line with bottles_sold < 0."""
    is_return = F.coalesce(F.col("bottles_sold") < 0, F.lit(False))
    return (
        sales.select(F.year("date").alias("year"), F.month("date").alias("month"), "sale", is_return.alias("_ret"))
        .groupBy("year", "month")
        .agg(
            _sum_or_zero(F.when(~F.col("_ret"), F.col("sale"))).alias("gross"),
            _sum_or_zero(F.when(F.col("_ret"), F.col("sale"))).alias("returns"),
            F.count(F.lit(1)).alias("lines"),
        )
        .select("year", "month", "gross", "returns", (F.col("gross") - F.col("returns")).alias("net"), "lines")
    )


# Spark SQL over the tables registered in liquor_mart; the same report as
# revenue_by_quarter_category, with each dimension made unique by key first.
REVENUE_BY_QUARTER_CATEGORY_CATALOG_SQL = """
WITH category_by_code AS (
  SELECT category, min_by(category_name, struct(category_name IS NULL, category_name)) AS category_name
  FROM liquor_mart.category
  WHERE category IS NOT NULL
  GROUP BY category
)
SELECT t.year, t.quarter, c.category_name,
       count(*) AS lines,
       CAST(sum(o.bottles_sold) AS BIGINT) AS bottles,
       sum(o.sale_dollar) AS revenue
FROM liquor_mart.orders o
LEFT JOIN liquor_mart.time t ON o.date = t.date
LEFT JOIN category_by_code c ON o.category_number = c.category
GROUP BY t.year, t.quarter, c.category_name
"""


# ---- DuckDB reference SQL over the staged extract ------------------------------------------

_WITH_FACT = SALES_TYPED_CTE + FACT_CTE
_WITH_STAR = SALES_TYPED_CTE + STAR_CTE

REVENUE_BY_QUARTER_CATEGORY_SQL = _WITH_STAR + """
SELECT year, quarter, category_name, count(*) AS lines, sum(bottles_sold)::BIGINT AS bottles,
       sum(sale_dollar) AS revenue
FROM star GROUP BY year, quarter, category_name
"""

DAILY_STORE_SALES_SQL = _WITH_FACT + """
SELECT store_number, date, count(*) AS lines, sum(bottles_sold)::BIGINT AS bottles,
       sum(volume_sold_liters::DOUBLE) AS liters, sum(sale_dollar) AS revenue
FROM fact GROUP BY store_number, date
"""

MONTHLY_COUNTY_SALES_SQL = _WITH_FACT + """
SELECT county_number, year(date)::INT AS year, month(date)::INT AS month, count(*) AS lines,
       sum(sale_dollar) AS revenue, sum(volume_sold_liters::DOUBLE) AS liters,
       count(DISTINCT store_number) AS stores
FROM fact GROUP BY ALL
"""

WEEKLY_SALES_ISO_SQL = _WITH_FACT + """
SELECT date_trunc('week', date)::DATE AS week_start, isoyear(date_trunc('week', date))::INT AS iso_year,
       weekofyear(date_trunc('week', date))::INT AS iso_week, count(*) AS lines,
       sum(sale_dollar) AS revenue, count(DISTINCT date) AS days
FROM fact WHERE date IS NOT NULL GROUP BY ALL
"""

TOP_ITEMS_BY_CATEGORY_YEAR_SQL = _WITH_STAR + """
SELECT year, category_name, rank::INT AS rank, item_number, item_description, revenue FROM (
  SELECT year, category_name, item_number, min(item_description) AS item_description,
         coalesce(sum(sale_dollar), 0) AS revenue,
         row_number() OVER (PARTITION BY year, category_name
                            ORDER BY coalesce(sum(sale_dollar), 0) DESC, item_number) AS rank
  FROM star WHERE year IS NOT NULL AND item_number IS NOT NULL
  GROUP BY year, category_name, item_number
) WHERE rank <= 5
"""

VENDOR_SHARE_BY_YEAR_SQL = _WITH_STAR + """
SELECT year, vendor_number, vendor_name, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY year) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY year) END AS share
FROM (
  SELECT year, vendor_number, min(vendor_name) AS vendor_name, coalesce(sum(sale_dollar), 0) AS revenue
  FROM star WHERE year IS NOT NULL GROUP BY year, vendor_number
)
"""

WEEKEND_VS_WEEKDAY_SQL = _WITH_STAR + """
SELECT year, weekend, count(*) AS lines, coalesce(sum(sale_dollar), 0) AS revenue,
       count(DISTINCT date) AS days, coalesce(sum(sale_dollar), 0) / count(DISTINCT date) AS revenue_per_day
FROM star WHERE date IS NOT NULL GROUP BY year, weekend
"""

STORE_RANK_IN_CITY_SQL = _WITH_STAR + """
SELECT year, city, store_number, revenue,
       dense_rank() OVER (PARTITION BY year, city ORDER BY revenue DESC)::INT AS rank
FROM (
  SELECT year, city, store_number, coalesce(sum(sale_dollar), 0) AS revenue
  FROM star WHERE year IS NOT NULL AND store_number IS NOT NULL AND city IS NOT NULL
  GROUP BY year, city, store_number
)
"""

STORE_RUNNING_REVENUE_SQL = _WITH_FACT + """
SELECT store_number, date, day_revenue,
       sum(day_revenue) OVER (PARTITION BY store_number ORDER BY date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM (
  SELECT store_number, date, coalesce(sum(sale_dollar), 0) AS day_revenue
  FROM fact WHERE store_number IS NOT NULL AND date IS NOT NULL GROUP BY store_number, date
)
"""

STATEWIDE_MOVING_AVERAGE_SQL = _WITH_FACT + """
SELECT date, revenue,
       sum(revenue) OVER (ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM (SELECT date, coalesce(sum(sale_dollar), 0) AS revenue FROM fact WHERE date IS NOT NULL GROUP BY date)
"""

CATEGORY_YOY_GROWTH_SQL = _WITH_STAR + """
, per_year AS (
  SELECT category_name, year, coalesce(sum(sale_dollar), 0) AS revenue
  FROM star WHERE year IS NOT NULL GROUP BY category_name, year
)
SELECT a.category_name, a.year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS growth
FROM per_year a LEFT JOIN per_year b
  ON a.category_name IS NOT DISTINCT FROM b.category_name AND b.year = a.year - 1
"""

SALES_ROLLUP_CALENDAR_SQL = _WITH_STAR + """
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year, quarter, month, count(*) AS lines, coalesce(sum(sale_dollar), 0) AS revenue
FROM star GROUP BY ROLLUP (year, quarter, month)
"""

CATEGORY_MONTH_PIVOT_SQL = _WITH_STAR + "SELECT year, category_name, " + ", ".join(
    f"sum(CASE WHEN month = {m} THEN sale_dollar END) AS m{m:02d}" for m in range(1, 13)
) + """, sum(sale_dollar) AS total
FROM star WHERE year IS NOT NULL GROUP BY year, category_name
"""

MARKUP_BY_CATEGORY_SQL = SALES_TYPED_CTE + """
SELECT category, year(date)::INT AS year, count(*) AS lines,
       avg(state_bottle_retail / state_bottle_cost - 1) AS avg_markup,
       min(state_bottle_retail / state_bottle_cost - 1) AS min_markup,
       max(state_bottle_retail / state_bottle_cost - 1) AS max_markup
FROM sales_typed
WHERE date IS NOT NULL AND state_bottle_retail IS NOT NULL AND state_bottle_cost > 0
GROUP BY ALL
"""

BOTTLE_SIZE_MIX_SQL = SALES_TYPED_CTE + """
SELECT year, bottle_ml, lines, bottles, liters, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY year) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY year) END AS revenue_share
FROM (
  SELECT year(date)::INT AS year,
         CASE WHEN regexp_full_match(bottle_volume, '\\s*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*')
              THEN trim(bottle_volume)::DOUBLE END AS bottle_ml,
         count(*) AS lines, coalesce(sum(bottles_sold), 0)::BIGINT AS bottles,
         coalesce(sum(volume_sold_liters::DOUBLE), 0) AS liters, coalesce(sum(sale), 0) AS revenue
  FROM sales_typed WHERE date IS NOT NULL GROUP BY ALL
)
"""

SIGNED_REVENUE_BY_MONTH_SQL = SALES_TYPED_CTE + """
SELECT year(date)::INT AS year, month(date)::INT AS month,
       coalesce(sum(CASE WHEN NOT coalesce(bottles_sold < 0, false) THEN sale END), 0) AS gross,
       coalesce(sum(CASE WHEN bottles_sold < 0 THEN sale END), 0) AS returns,
       coalesce(sum(CASE WHEN NOT coalesce(bottles_sold < 0, false) THEN sale END), 0)
         - coalesce(sum(CASE WHEN bottles_sold < 0 THEN sale END), 0) AS net,
       count(*) AS lines
FROM sales_typed GROUP BY ALL
"""
