"""The star schema: seven dimensions and one fact built from typed sales lines.

Every builder is a pure ``DataFrame -> DataFrame`` function over typed sales
(see ``starmart.sources.staged``). Writing, auditing and cataloguing live in
``starmart.plans.build``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns
from starmart.operators.relational import BROADCAST_BYTES, distinct_rows, first_by_key, sized_broadcast
from starmart.schema import STAR_COLUMNS
from starmart.sources.staged import SALES_TYPED_CTE



def dim_store(sales: DataFrame) -> DataFrame:
    """Distinct store attribute tuples; a store number repeats once per attribute variant."""
    return distinct_rows(sales, STAR_COLUMNS["store"])


def dim_item(sales: DataFrame) -> DataFrame:
    """Distinct (item_number, item_description) pairs."""
    return distinct_rows(sales, STAR_COLUMNS["item"])


def dim_vendor(sales: DataFrame) -> DataFrame:
    """Distinct (vendor_number, vendor_name) pairs."""
    return distinct_rows(sales, STAR_COLUMNS["vendor"])


def dim_city(sales: DataFrame) -> DataFrame:
    """Distinct (zip_code, city) pairs."""
    return distinct_rows(sales, STAR_COLUMNS["city"])


def dim_category(sales: DataFrame) -> DataFrame:
    """Distinct (category, category_name) pairs."""
    return distinct_rows(sales, STAR_COLUMNS["category"])


def dim_item_price(sales: DataFrame) -> DataFrame:
    """One cost and retail price per (item_number, date), both taken from one line.

    The line kept is the one with the lowest cost, then the lowest retail price,
    NULLs after any number.
    """
    priced = sales.select(
        "item_number",
        "date",
        F.col("state_bottle_cost").alias("state_bottle_cost_dollar"),
        F.col("state_bottle_retail").alias("state_bottle_retail_dollar"),
    )
    return first_by_key(
        priced,
        ["item_number", "date"],
        ["state_bottle_cost_dollar", "state_bottle_retail_dollar"],
    )


def dim_time(sales: DataFrame) -> DataFrame:
    """One row per sale date that occurs (NULL included) with calendar attributes.

    Dates are made distinct first, so the calendar is computed once per day.
    """
    days = sales.select("date").distinct()
    return days.withColumns(calendar_columns("date")).select(*STAR_COLUMNS["time"])


def fact_orders(sales: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every sales line with natural keys and three measures; repeats kept.

    ``keep`` names columns of ``sales`` (such as a source file) placed before the fact columns.
    """
    return sales.select(
        *(keep or []),
        "invoice_number",
        "date",
        "store_number",
        "zip_code",
        "county_number",
        "vendor_number",
        "item_number",
        F.col("category").alias("category_number"),
        "bottles_sold",
        F.col("sale").alias("sale_dollar"),
        "volume_sold_liters",
    )


STAR_BUILDERS = {
    "store": dim_store,
    "item": dim_item,
    "vendor": dim_vendor,
    "city": dim_city,
    "category": dim_category,
    "item_price": dim_item_price,
    "time": dim_time,
    "orders": fact_orders,
}

# How the star join reaches each dimension: fact key column, dimension key, attributes.
JOIN_EDGES: dict[str, tuple[str, str, list[str]]] = {
    "store": ("store_number", "store_number", ["store_name", "address", "store_location"]),
    "item": ("item_number", "item_number", ["item_description"]),
    "vendor": ("vendor_number", "vendor_number", ["vendor_name"]),
    "city": ("zip_code", "zip_code", ["city"]),
    "category": ("category_number", "category", ["category_name"]),
}

_MAX_ATTRS = max(len(attrs) for _, _, attrs in JOIN_EDGES.values())


def unique_dimensions(
    sales: DataFrame, names: list[str], broadcast_bytes: int = BROADCAST_BYTES
) -> dict[str, DataFrame]:
    """All requested dimensions of ``sales``, each unique by key, from one pass over the lines.

    Every line is exploded into one slot per dimension (kind, int key, text key,
    attributes) and one grouped ``min(struct)`` keeps, per key, the smallest
    attribute tuple (NULLs last). Partial aggregation collapses the slots before
    the shuffle, so the result is as small as the dimensions. It is written and
    measured once, and broadcast when it has at most ``broadcast_bytes``.
    """
    slots = []
    for name in names:
        _, key, attrs = JOIN_EDGES[name]
        is_text = key == "zip_code"
        padded = [F.col(a) for a in attrs] + [F.lit(None).cast("string")] * (_MAX_ATTRS - len(attrs))
        slots.append(F.struct(
            F.lit(name).alias("kind"),
            (F.lit(None) if is_text else F.col(key)).cast("int").alias("int_key"),
            (F.col(key) if is_text else F.lit(None)).cast("string").alias("text_key"),
            *[c.alias(f"a{i}") for i, c in enumerate(padded)],
        ))
    attr_cols = [f"a{i}" for i in range(_MAX_ATTRS)]
    lines = sales.select(F.explode(F.array(*slots)).alias("s")).select("s.*")
    lines = lines.filter(F.col("int_key").isNotNull() | F.col("text_key").isNotNull())
    best = first_by_key(lines, ["kind", "int_key", "text_key"], attr_cols)
    best = sized_broadcast(best, broadcast_bytes)
    out = {}
    for name in names:
        _, key, attrs = JOIN_EDGES[name]
        key_col = "text_key" if key == "zip_code" else "int_key"
        out[name] = best.filter(F.col("kind") == name).select(
            F.col(key_col).alias("_dim_key"), *[F.col(f"a{i}").alias(a) for i, a in enumerate(attrs)]
        )
    return out


def star_view(
    sales: DataFrame, attach: list[str] | None = None, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Fact rows of one typed sales frame with the chosen dimensions' attributes attached.

    ``attach`` names dimensions of ``JOIN_EDGES`` (default: all). Each is first made unique by
    key, so no fact row is multiplied; unmatched rows stay with NULL attributes.
    """
    attach = list(JOIN_EDGES) if attach is None else attach
    fact = fact_orders(sales)
    out = fact
    if attach:
        reduced = unique_dimensions(sales, attach, broadcast_bytes)
        for name in attach:
            dim = reduced[name]
            out = out.join(dim, out[JOIN_EDGES[name][0]] == dim["_dim_key"], "left").drop("_dim_key")
    out = out.withColumns(calendar_columns("date"))
    wanted = list(fact.columns)
    for name in attach:
        wanted += JOIN_EDGES[name][2]
    return out.select(*wanted, "weekend", "year", "month", "quarter")


# ---- DuckDB reference SQL over the staged extract ------------------------------------------

# The orders fact as a common table expression following the typed view.
FACT_CTE = """, fact AS (
  SELECT invoice_number, date, store_number, zip_code, county_number, vendor_number, item_number,
         category AS category_number, bottles_sold, sale AS sale_dollar, volume_sold_liters
  FROM sales_typed
)
"""

# Each joinable dimension reduced to one row per key (smallest remaining columns, NULLs last),
# then the fact with their attributes and the calendar attributes of its date.
STAR_CTE = FACT_CTE + """, store_u AS (
  SELECT store_number, first(struct_pack(store_name := store_name, address := address, store_location := store_location)
         ORDER BY store_name NULLS LAST, address NULLS LAST, store_location NULLS LAST) AS s
  FROM (SELECT DISTINCT store_number, store_name, address, store_location FROM sales_typed)
  WHERE store_number IS NOT NULL GROUP BY store_number
), item_u AS (
  SELECT item_number, min(item_description) AS item_description
  FROM sales_typed WHERE item_number IS NOT NULL GROUP BY item_number
), vendor_u AS (
  SELECT vendor_number, min(vendor_name) AS vendor_name
  FROM sales_typed WHERE vendor_number IS NOT NULL GROUP BY vendor_number
), city_u AS (
  SELECT zip_code, min(city) AS city FROM sales_typed WHERE zip_code IS NOT NULL GROUP BY zip_code
), category_u AS (
  SELECT category, min(category_name) AS category_name
  FROM sales_typed WHERE category IS NOT NULL GROUP BY category
), star AS (
  SELECT f.*, s.s.store_name AS store_name, s.s.address AS address, s.s.store_location AS store_location,
         i.item_description, v.vendor_name, c.city, g.category_name,
         CASE WHEN f.date IS NULL THEN NULL WHEN dayofweek(f.date) IN (0, 6) THEN 1 ELSE 0 END AS weekend,
         year(f.date)::INT AS year, month(f.date)::INT AS month, quarter(f.date)::INT AS quarter
  FROM fact f
  LEFT JOIN store_u s ON f.store_number = s.store_number
  LEFT JOIN item_u i ON f.item_number = i.item_number
  LEFT JOIN vendor_u v ON f.vendor_number = v.vendor_number
  LEFT JOIN city_u c ON f.zip_code = c.zip_code
  LEFT JOIN category_u g ON f.category_number = g.category
)
"""

SALES_TYPED_ORACLE_SQL = SALES_TYPED_CTE + "SELECT * FROM sales_typed"
DIM_STORE_SQL = SALES_TYPED_CTE + "SELECT DISTINCT store_number, store_name, address, store_location FROM sales_typed"
DIM_ITEM_SQL = SALES_TYPED_CTE + "SELECT DISTINCT item_number, item_description FROM sales_typed"
DIM_VENDOR_SQL = SALES_TYPED_CTE + "SELECT DISTINCT vendor_number, vendor_name FROM sales_typed"
DIM_CITY_SQL = SALES_TYPED_CTE + "SELECT DISTINCT zip_code, city FROM sales_typed"
DIM_CATEGORY_SQL = SALES_TYPED_CTE + "SELECT DISTINCT category, category_name FROM sales_typed"
DIM_ITEM_PRICE_SQL = SALES_TYPED_CTE + """
SELECT item_number, date, p.c AS state_bottle_cost_dollar, p.r AS state_bottle_retail_dollar
FROM (
  SELECT item_number, date,
         first(struct_pack(c := state_bottle_cost, r := state_bottle_retail)
               ORDER BY state_bottle_cost NULLS LAST, state_bottle_retail NULLS LAST) AS p
  FROM sales_typed GROUP BY item_number, date
)
"""
DIM_TIME_SQL = SALES_TYPED_CTE + """
SELECT date,
       CASE WHEN date IS NULL THEN NULL WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS weekend,
       year(date)::INT AS year, month(date)::INT AS month, quarter(date)::INT AS quarter
FROM (SELECT DISTINCT date FROM sales_typed)
"""
FACT_ORDERS_SQL = SALES_TYPED_CTE + FACT_CTE + "SELECT * FROM fact"
STAR_JOIN_SQL = SALES_TYPED_CTE + STAR_CTE + """
SELECT invoice_number, date, store_number, zip_code, county_number, vendor_number, item_number,
       category_number, bottles_sold, sale_dollar, volume_sold_liters, store_name, address,
       store_location, item_description, vendor_name, city, category_name, weekend, year, month, quarter
FROM star
"""
