"""A star that remembers: sales keep the store version, the price and the licence of their own day.

A row finds its period by its key and date. The periods of a key travel as one list, so a join on
the key alone is enough: it pairs no sale with more than one row, however many versions a store
or an item has had.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.relational import sized_broadcast
from starmart.plans.history import ITEM_PRICE_HISTORY_SQL, STORE_HISTORY_SQL, item_price_history, store_history
from starmart.plans.star import FACT_CTE, fact_orders
from starmart.sources.sinks import write_parquet_overwrite
from starmart.sources.staged import SALES_TYPED_CTE

STORE_VERSIONS = "store_version_table.parquet"
ITEM_PRICES = "item_price_period_table.parquet"
VERSIONED_ORDERS = "versioned_order_fact.parquet"
#: Days a price must last, and its predecessor must have lasted, for its effect to be measured.
LASTING_DAYS = 28


def period_key(number: Column | str, valid_from: Column | str) -> Column:
    """A 64-bit key of a period: its number in the upper half, its first day in the lower.

    It is unique as long as a number has one period for each first day, and stays the same when
    the history grows.
    """
    number = F.col(number) if isinstance(number, str) else number
    return F.shiftleft(number.cast("long"), 32).bitwiseOR(F.unix_date(valid_from).cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))


def attach_period(rows: DataFrame, periods: DataFrame, key: str, carry: list[str], name: str = "period") -> DataFrame:
    """``rows`` with ``name``, a struct of ``valid_from`` and ``carry`` of the period that holds their ``date``.

    A period holds the days from ``valid_from`` until before ``valid_to``, or without end if that
    is NULL. Of several the one that began last counts, then the greatest by ``carry``. Rows whose
    key or date is NULL, or whose date no period holds, get NULL. No row is repeated.
    """
    packed = (
        periods.filter(F.col(key).isNotNull() & F.col("valid_from").isNotNull())
        .groupBy(F.col(key).alias("_key"))
        .agg(F.collect_list(F.struct("valid_from", *carry, "valid_to")).alias("_periods"))
    )
    holds = lambda p: (p["valid_from"] <= F.col("date")) & (p["valid_to"].isNull() | (F.col("date") < p["valid_to"]))
    found = F.array_max(F.filter("_periods", holds)).dropFields("valid_to")
    return rows.join(sized_broadcast(packed), F.col(key) == F.col("_key"), "left").withColumn(name, found).drop("_key", "_periods")


class VersionedStar(NamedTuple):
    """The published tables: store versions, price periods, and the fact that refers to both."""

    stores: DataFrame
    prices: DataFrame
    orders: DataFrame


def publish_versions(sales: DataFrame, base: str) -> VersionedStar:
    """Write both histories, each row with its key, and every fact row once with the two keys, under ``base``.

    ``store_version_key`` and ``item_price_key`` are NULL where a sale has no store, item or date.
    """
    spark, base = sales.sparkSession, base.rstrip("/")
    histories = {
        STORE_VERSIONS: store_history(sales).withColumn("store_version_key", period_key("store_number", "valid_from")),
        ITEM_PRICES: item_price_history(sales).withColumn("item_price_key", period_key("item_number", "valid_from")),
    }
    for directory, history in histories.items():
        write_parquet_overwrite(history, f"{base}/{directory}")
    stores, prices = (spark.read.parquet(f"{base}/{directory}") for directory in histories)
    orders = attach_period(fact_orders(sales), stores, "store_number", ["store_version_key"], "_store")
    orders = attach_period(orders, prices, "item_number", ["item_price_key"], "_price")
    write_parquet_overwrite(orders.select("*", "_store.store_version_key", "_price.item_price_key").drop("_store", "_price"), f"{base}/{VERSIONED_ORDERS}")
    return read_versions(spark, base)


def read_versions(spark: SparkSession, base: str) -> VersionedStar:
    """The tables that ``publish_versions`` wrote under ``base``."""
    return VersionedStar(*(spark.read.parquet(f"{base.rstrip('/')}/{d}") for d in (STORE_VERSIONS, ITEM_PRICES, VERSIONED_ORDERS)))


def sales_by_store_version(star: VersionedStar) -> DataFrame:
    """Lines, bottles, net revenue and cost of each store version, from the published tables.

    Sales without a version are grouped by their store number, NULL included. Sums ignore NULLs.
    """
    signed = F.when(F.col("bottles_sold") < 0, -F.col("sale_dollar")).otherwise(F.col("sale_dollar"))
    grouped = star.orders.groupBy("store_number", "store_version_key", "item_price_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("bottles_sold").alias("bottles"), F.sum(signed).alias("revenue")
    )
    prices = sized_broadcast(star.prices.select("item_price_key", "state_bottle_cost_dollar"))
    by_version = (
        grouped.join(prices, "item_price_key", "left")
        .groupBy("store_number", "store_version_key")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("bottles").alias("bottles"),
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("bottles") * F.col("state_bottle_cost_dollar")).alias("cost"),
        )
    )
    versions = star.stores.select("store_version_key", "valid_from", "store_name", "address")
    return by_version.join(versions, "store_version_key", "left").select(
        "store_number", "valid_from", "store_name", "address", "lines", "bottles", "revenue", "cost"
    )


def price_change_response(sales: DataFrame, days: int = LASTING_DAYS) -> DataFrame:
    """Bottles sold in the ``days`` before and after each lasting change of an item's retail price.

    A change is lasting if the price before it and the new one each held for ``days`` at least.
    Bottles are summed by item and day first. Windows over these days then give both sums, so no
    sale is paired with a change.
    """
    fact = fact_orders(sales).filter(F.col("item_number").isNotNull() & F.col("date").isNotNull())
    last_day = fact_orders(sales).agg(F.max("date")).first()[0]
    by_item = Window.partitionBy("item_number").orderBy("valid_from")
    retail = F.col("state_bottle_retail_dollar")
    until = F.coalesce("valid_to", F.date_add(F.lit(last_day).cast("date"), 1))
    changes = (
        item_price_history(sales)
        .withColumns({"old_retail": F.lag(retail).over(by_item), "_before": F.lag("valid_from").over(by_item)})
        .filter((F.col("old_retail") != retail) & (F.datediff("valid_from", "_before") >= days) & (F.datediff(until, "valid_from") >= days))
        .select("item_number", F.col("valid_from").alias("date"), "old_retail", retail.alias("new_retail"))
    )
    day = Window.partitionBy("item_number").orderBy(F.unix_date("date"))
    sums = {"bottles_before": day.rangeBetween(-days, -1), "bottles_after": day.rangeBetween(0, days - 1)}
    daily = fact.groupBy("item_number", "date").agg(F.sum("bottles_sold").alias("_bottles"))
    around = daily.select("item_number", "date", *[F.coalesce(F.sum("_bottles").over(w), F.lit(0)).alias(n) for n, w in sums.items()])
    return changes.join(around, ["item_number", "date"]).select(
        "item_number",
        F.col("date").alias("changed_on"),
        "old_retail",
        "new_retail",
        *sums,
        F.when(F.col("bottles_before") > 0, F.col("bottles_after") / F.col("bottles_before") - 1).alias("response"),
    )


def licensed_sales(fact: DataFrame, licenses: DataFrame) -> DataFrame:
    """Every fact row with ``license_id`` and ``holder`` of the licence in force on its day, and its ``status``.

    Of overlapping licences the one that began last counts, then the greatest id.
    """
    found = attach_period(fact, licenses, "store_number", ["license_id", "holder"], "_license")
    unknown = F.col("store_number").isNull() | F.col("date").isNull()
    status = F.when(F.col("_license").isNotNull(), "licensed").when(unknown, "unknown").otherwise("unlicensed")
    return found.select(*fact.columns, "_license.license_id", "_license.holder", status.alias("status"))


def license_audit(fact: DataFrame, licenses: DataFrame, base: str) -> DataFrame:
    """Sales by store and licence; the unlicensed rows are written under ``base`` for inspectors."""
    audited = licensed_sales(fact, licenses)
    unlicensed = audited.filter(F.col("status") == "unlicensed").select(*fact.columns)
    write_parquet_overwrite(unlicensed, f"{base.rstrip('/')}/unlicensed_sales.parquet")
    return audited.groupBy("store_number", "license_id", "status", "holder").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sale_dollar").alias("revenue"),
    )


# ---- DuckDB reference SQL over the staged extract ------------------------------------------

_HISTORIES_CTE = SALES_TYPED_CTE + FACT_CTE + f""", versions AS ({STORE_HISTORY_SQL}), prices AS ({ITEM_PRICE_HISTORY_SQL})
"""

VERSIONED_STAR_SQL = _HISTORIES_CTE + """
SELECT f.store_number, v.valid_from, any_value(v.store_name) AS store_name, any_value(v.address) AS address,
       count(*) AS lines, sum(bottles_sold)::BIGINT AS bottles,
       sum(CASE WHEN bottles_sold < 0 THEN -sale_dollar ELSE sale_dollar END) AS revenue,
       sum(bottles_sold * p.state_bottle_cost_dollar) AS cost
FROM fact f
LEFT JOIN versions v ON f.store_number = v.store_number AND f.date >= v.valid_from
     AND (v.valid_to IS NULL OR f.date < v.valid_to)
LEFT JOIN prices p ON f.item_number = p.item_number AND f.date >= p.valid_from
     AND (p.valid_to IS NULL OR f.date < p.valid_to)
GROUP BY f.store_number, v.valid_from
"""

PRICE_CHANGE_RESPONSE_SQL = _HISTORIES_CTE + """
, steps AS (
  SELECT *, lag(state_bottle_retail_dollar) OVER w AS old_retail, lag(valid_from) OVER w AS began,
         coalesce(valid_to, (SELECT max(date) FROM fact) + 1) AS until
  FROM prices WINDOW w AS (PARTITION BY item_number ORDER BY valid_from)
), changes AS (
  SELECT item_number, valid_from AS changed_on, old_retail, state_bottle_retail_dollar AS new_retail FROM steps
  WHERE old_retail <> state_bottle_retail_dollar AND valid_from - began >= 28 AND until - valid_from >= 28
), summed AS (
  SELECT c.*,
         coalesce(sum(bottles_sold) FILTER (f.date < changed_on), 0)::BIGINT AS bottles_before,
         coalesce(sum(bottles_sold) FILTER (f.date >= changed_on), 0)::BIGINT AS bottles_after
  FROM changes c LEFT JOIN fact f
       ON f.item_number = c.item_number AND f.date >= changed_on - 28 AND f.date < changed_on + 28
  GROUP BY ALL
)
SELECT *, CASE WHEN bottles_before > 0 THEN bottles_after / bottles_before - 1 END AS response FROM summed
"""

LICENSE_AUDIT_SQL = SALES_TYPED_CTE + FACT_CTE + """
, numbered AS (SELECT *, row_number() OVER () AS n FROM fact)
, covered AS (
  SELECT f.*, l.license_id, l.holder,
         row_number() OVER (PARTITION BY n ORDER BY l.valid_from DESC NULLS LAST, l.license_id DESC NULLS LAST) AS best
  FROM numbered f LEFT JOIN store_licenses l
       ON f.store_number = l.store_number AND f.date >= l.valid_from AND (l.valid_to IS NULL OR f.date < l.valid_to)
)
SELECT store_number, license_id,
       CASE WHEN license_id IS NOT NULL THEN 'licensed' WHEN store_number IS NULL OR date IS NULL THEN 'unknown'
            ELSE 'unlicensed' END AS status,
       holder, min(date) AS first_date, max(date) AS last_date, count(*) AS lines, sum(sale_dollar) AS revenue
FROM covered WHERE best = 1 GROUP BY ALL
"""
