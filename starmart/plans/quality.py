"""Data-quality reports over the staged text extract and the typed lines.

Reports that look at many columns turn each row into (column, value) pairs with
one ``explode`` and aggregate once, rather than running one job per column or
one distinct aggregate per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.parsing import parse_decimal
from starmart.operators.relational import sized_broadcast
from starmart.plans.star import dim_category, dim_city, dim_item, dim_store, dim_vendor
from starmart.schema import LITERS_PER_GALLON, SALES_COLUMNS
from starmart.sources.staged import SALES_TYPED_CTE, duckdb_typed_expr, typed_field

# Sale fields whose text is read as a number or a date.
CHECKED_FIELDS = [
    "date", "store_number", "county_number", "category", "vendor_number", "item_number",
    "pack", "bottles_sold", "state_bottle_cost", "state_bottle_retail", "sale",
    "volume_sold_liters", "volume_sold_gallons",
]

_BLANK = r"^\s*$"


def bad_value_report(raw: DataFrame) -> DataFrame:
    """Every non-blank raw value of a typed field that typing turns into NULL, with its count."""
    cells = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            (F.col(name).isNotNull() & ~F.col(name).rlike(_BLANK) & typed_field(name, F.col(name)).isNull()).alias("bad"),
        )
        for name in CHECKED_FIELDS
    ])
    bad = raw.select(F.explode(F.filter(cells, lambda c: c["bad"])).alias("c"))
    return bad.groupBy(F.col("c.column_name").alias("column_name"), F.col("c.raw_value").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def null_profile(raw: DataFrame) -> DataFrame:
    """Rows, missing values and distinct non-missing values for every column, also of a table without rows."""
    cells = []
    for field in raw.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            value = F.when(~c.rlike(_BLANK), c)
        else:
            value = c.cast("string")
        cells.append(F.struct(F.lit(field.name).alias("column_name"), value.alias("value")))
    pairs = raw.select(F.explode(F.array(*cells)).alias("c")).select("c.column_name", "c.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    names = F.array(*[F.lit(name) for name in raw.columns])
    none = raw.sparkSession.range(1).select(F.explode(names).alias("column_name"), F.lit(None).alias("value"), F.lit(0).alias("n"))
    return per_value.union(none).groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing"),
        F.count("value").alias("distinct_values"),
    )


def _row_hash() -> F.Column:
    """64-bit hash of the 24 sale fields as text (NULL-aware); equal lines hash equally."""
    return F.xxhash64(*[F.col(c) for c in SALES_COLUMNS])


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Sales lines (all 24 fields as text) delivered more than once, with copies and arrival span.

    A first pass counts 64-bit row hashes, which shuffles eight bytes per line
    instead of the whole line; only lines whose hash occurs more than once go
    on to the exact grouping by all 24 fields, so hash collisions can add
    candidates but never change the answer.
    """
    hashed = raw.withColumn("_h", _row_hash())
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_h")
    candidates = hashed.join(sized_broadcast(repeated), "_h", "left_semi")
    return (
        candidates.groupBy(*SALES_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.size(F.collect_set("source_file")).cast("bigint").alias("files"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("copies") > 1)
        .select("invoice_number", "copies", "files", "first_received", "last_received")
    )


def invoice_conflicts(raw: DataFrame) -> DataFrame:
    """Invoice numbers carried by lines that differ in at least one of the 24 fields.

    Only invoice numbers on more than one line can conflict; a narrow count by
    invoice number finds them, and the exact comparison of whole lines runs on
    those lines alone.
    """
    numbered = raw.filter(F.col("invoice_number").isNotNull())
    shared = (
        numbered.groupBy("invoice_number").agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1).select("invoice_number")
    )
    candidates = numbered.join(sized_broadcast(shared), "invoice_number", "left_semi")
    variants = candidates.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy("invoice_number")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("rows"))
        .filter(F.col("variants") > 1)
    )


def utc_date(df: DataFrame, ts: str) -> F.Column:
    """Calendar date of timestamp column ``ts`` in UTC, whatever the session time zone.

    A timestamp without time zone already holds the UTC wall clock and is cut to
    its date directly; a zoned timestamp is converted from its instant.
    """
    if isinstance(df.schema[ts].dataType, T.TimestampNTZType):
        return F.col(ts).cast("date")
    micros_per_day = F.lit(86_400_000_000)
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / micros_per_day).cast("int"))


def late_lines(raw: DataFrame) -> DataFrame:
    """Per delivery file: lines, unreadable dates, lines more than a day late, worst lag."""
    typed = raw.select(
        "source_file",
        utc_date(raw, "received_at").alias("received_date"),
        typed_field("date", F.col("date")).alias("date"),
    )
    lag = F.datediff("received_date", "date")
    return typed.groupBy("source_file").agg(
        F.min("received_date").alias("received_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("date").isNull()).alias("unreadable_dates"),
        F.count_if(lag > 1).alias("late_lines"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def dimension_key_conflicts(sales: DataFrame) -> DataFrame:
    """Dimension keys that own more than one row because attributes drift."""
    dims = [
        ("store", dim_store(sales), "store_number"),
        ("item", dim_item(sales), "item_number"),
        ("vendor", dim_vendor(sales), "vendor_number"),
        ("city", dim_city(sales), "zip_code"),
        ("category", dim_category(sales), "category"),
    ]
    parts = [
        d.select(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key_value"))
        for name, d, key in dims
    ]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return (
        unioned.groupBy("dimension", "key_value")
        .agg(F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
    )


def item_price_conflicts(sales: DataFrame) -> DataFrame:
    """Item-days whose lines carry more than one (cost, retail) pair."""
    pairs = (
        sales.filter(F.col("item_number").isNotNull() & F.col("date").isNotNull())
        .groupBy("item_number", "date", "state_bottle_cost", "state_bottle_retail")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("item_number", "date")
        .agg(
            F.count(F.lit(1)).alias("price_pairs"),
            F.sum("n").cast("bigint").alias("lines"),
            F.min("state_bottle_cost").alias("min_cost"),
            F.max("state_bottle_cost").alias("max_cost"),
        )
        .filter(F.col("price_pairs") > 1)
    )


def item_category_conflicts(sales: DataFrame) -> DataFrame:
    """Items sold under two or more category codes, with the dates each code was used."""
    per_code = (
        sales.filter(F.col("item_number").isNotNull() & F.col("category").isNotNull())
        .groupBy("item_number", "category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    codes = F.count(F.lit(1)).over(Window.partitionBy("item_number"))
    return per_code.withColumn("codes", codes).filter(F.col("codes") >= 2)


def volume_consistency(sales: DataFrame) -> DataFrame:
    """Lines whose litres disagree with bottles x bottle size, or gallons with litres."""
    bottle_ml = parse_decimal("bottle_volume")
    expected_liters = F.col("bottles_sold") * F.col("bottle_ml") / 1000
    expected_gallons = F.col("volume_sold_liters") / F.lit(LITERS_PER_GALLON)
    liters_bad = F.coalesce(F.abs(F.col("volume_sold_liters") - expected_liters) > 0.01, F.lit(False))
    gallons_bad = F.coalesce(F.abs(F.col("volume_sold_gallons") - expected_gallons) > 0.01, F.lit(False))
    issue = (
        F.when(liters_bad & gallons_bad, "both")
        .when(liters_bad, "liters")
        .when(gallons_bad, "gallons")
    )
    return (
        sales.select(
            "invoice_number", "date", "item_number", "bottles_sold", bottle_ml.alias("bottle_ml"),
            "volume_sold_liters", "volume_sold_gallons",
        )
        .withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
    )


def sale_amount_check(sales: DataFrame) -> DataFrame:
    """Lines whose sale differs from |bottles_sold| x retail price by more than half a cent."""
    expected = F.abs(F.col("bottles_sold")) * F.col("state_bottle_retail")
    return (
        sales.filter(
            F.col("bottles_sold").isNotNull() & F.col("state_bottle_retail").isNotNull() & F.col("sale").isNotNull()
        )
        .select(
            "invoice_number", "date", "item_number", "bottles_sold", "state_bottle_retail", "sale",
            expected.alias("expected_sale"),
        )
        .withColumn("difference", F.col("sale") - F.col("expected_sale"))
        .filter(F.abs(F.col("difference")) > 0.005)
    )


def most_common(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Per ``keys``: the ``value`` on the most rows (ties: smallest by code point), the number of
    distinct values and the rows counted. Pre-aggregates to (keys, value) before choosing.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v")))
    return counted.groupBy(*keys).agg(
        best["v"].alias(out),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum("_n").cast("bigint").alias("_rows"),
    )


def county_reference(sales: DataFrame) -> DataFrame:
    """One canonical county name per county number, with spelling variants and lines."""
    src = sales.filter(F.col("county_number").isNotNull() & F.col("county").isNotNull())
    return most_common(src, ["county_number"], "county", "county_name").select(
        "county_number", "county_name",
        F.col("_distinct").alias("spellings"), F.col("_rows").alias("lines"),
    )


def normal_form(c: str) -> F.Column:
    """Trimmed, inner white space collapsed to one space, lower-cased."""
    collapsed = F.regexp_replace(F.col(c), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def item_description_variants(sales: DataFrame) -> DataFrame:
    """Descriptions of one item that differ only in letter case or white space."""
    src = sales.filter(F.col("item_number").isNotNull() & F.col("item_description").isNotNull())
    counted = src.groupBy("item_number", "item_description").agg(F.count(F.lit(1)).alias("_n"))
    counted = counted.withColumn("normal_form", normal_form("item_description"))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("item_description").alias("v")))
    return (
        counted.groupBy("item_number", "normal_form")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("_n").cast("bigint").alias("lines"),
            best["v"].alias("spelling"),
        )
        .filter(F.col("variants") >= 2)
    )


# ---- DuckDB reference SQL over the staged extract ------------------------------------------

_BLANK_SQL = "regexp_full_match({c}, '\\s*')"

BAD_VALUE_REPORT_SQL = "SELECT column_name, raw_value, count(*) AS rows FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, \"{n}\" AS raw_value FROM liquor_sales "
    f"WHERE \"{n}\" IS NOT NULL AND NOT {_BLANK_SQL.format(c=chr(34) + n + chr(34))} "
    f"AND ({duckdb_typed_expr(n)}) IS NULL"
    for n in CHECKED_FIELDS
) + "\n) GROUP BY column_name, raw_value"

_PROFILE_TEXT_COLUMNS = SALES_COLUMNS + ["source_file"]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{n}' AS column_name, count(*) AS total_rows, "
        f"count(*) FILTER (WHERE \"{n}\" IS NULL OR regexp_full_match(\"{n}\", '\\s*')) AS missing, "
        f"count(DISTINCT CASE WHEN NOT regexp_full_match(\"{n}\", '\\s*') THEN \"{n}\" END) AS distinct_values "
        f"FROM liquor_sales"
        for n in _PROFILE_TEXT_COLUMNS
    ]
    + [
        "SELECT 'received_at' AS column_name, count(*) AS total_rows, "
        "count(*) FILTER (WHERE received_at IS NULL) AS missing, "
        "count(DISTINCT received_at) AS distinct_values FROM liquor_sales"
    ]
)

_ALL_FIELDS = ", ".join(f'"{n}"' for n in SALES_COLUMNS)

DUPLICATE_LINES_SQL = f"""
SELECT invoice_number, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM liquor_sales GROUP BY {_ALL_FIELDS} HAVING count(*) > 1
"""

INVOICE_CONFLICTS_SQL = f"""
SELECT invoice_number, count(*) AS variants, sum(n)::BIGINT AS rows FROM (
  SELECT {_ALL_FIELDS}, count(*) AS n FROM liquor_sales WHERE invoice_number IS NOT NULL
  GROUP BY {_ALL_FIELDS}
) GROUP BY invoice_number HAVING count(*) > 1
"""

LATE_LINES_SQL = f"""
SELECT source_file, min(received_at::DATE) AS received_date, count(*) AS lines,
       count(*) FILTER (WHERE d IS NULL) AS unreadable_dates,
       count(*) FILTER (WHERE received_at::DATE - d > 1) AS late_lines,
       max(received_at::DATE - d)::INT AS max_lag_days
FROM (SELECT source_file, received_at, {duckdb_typed_expr("date")} AS d FROM liquor_sales)
GROUP BY source_file
"""

DIMENSION_KEY_CONFLICTS_SQL = SALES_TYPED_CTE + """
SELECT dimension, key_value, count(*) AS versions FROM (
  SELECT 'store' AS dimension, store_number::VARCHAR AS key_value FROM
    (SELECT DISTINCT store_number, store_name, address, store_location FROM sales_typed)
  UNION ALL SELECT 'item', item_number::VARCHAR FROM (SELECT DISTINCT item_number, item_description FROM sales_typed)
  UNION ALL SELECT 'vendor', vendor_number::VARCHAR FROM (SELECT DISTINCT vendor_number, vendor_name FROM sales_typed)
  UNION ALL SELECT 'city', zip_code FROM (SELECT DISTINCT zip_code, city FROM sales_typed)
  UNION ALL SELECT 'category', category::VARCHAR FROM (SELECT DISTINCT category, category_name FROM sales_typed)
) GROUP BY dimension, key_value HAVING count(*) > 1
"""

ITEM_PRICE_CONFLICTS_SQL = SALES_TYPED_CTE + """
SELECT item_number, date, count(DISTINCT (state_bottle_cost, state_bottle_retail)) AS price_pairs,
       count(*) AS lines, min(state_bottle_cost) AS min_cost, max(state_bottle_cost) AS max_cost
FROM sales_typed WHERE item_number IS NOT NULL AND date IS NOT NULL
GROUP BY item_number, date
HAVING count(DISTINCT (state_bottle_cost, state_bottle_retail)) > 1
"""

ITEM_CATEGORY_CONFLICTS_SQL = SALES_TYPED_CTE + """
SELECT * FROM (
  SELECT item_number, category, count(*) AS lines, min(date) AS first_date, max(date) AS last_date,
         count(*) OVER (PARTITION BY item_number) AS codes
  FROM sales_typed WHERE item_number IS NOT NULL AND category IS NOT NULL
  GROUP BY item_number, category
) WHERE codes >= 2
"""

_BOTTLE_ML_SQL = (
    "CASE WHEN regexp_full_match(bottle_volume, '\\s*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*') "
    "THEN trim(bottle_volume)::DOUBLE END"
)

VOLUME_CONSISTENCY_SQL = SALES_TYPED_CTE + f"""
SELECT * FROM (
  SELECT invoice_number, date, item_number, bottles_sold, bottle_ml, volume_sold_liters, volume_sold_gallons,
         CASE WHEN lb AND gb THEN 'both' WHEN lb THEN 'liters' WHEN gb THEN 'gallons' END AS issue
  FROM (
    SELECT *, coalesce(abs(volume_sold_liters - bottles_sold * bottle_ml / 1000) > 0.01, false) AS lb,
              coalesce(abs(volume_sold_gallons - volume_sold_liters / 3.785411784) > 0.01, false) AS gb
    FROM (SELECT *, {_BOTTLE_ML_SQL} AS bottle_ml FROM sales_typed)
  )
) WHERE issue IS NOT NULL
"""

SALE_AMOUNT_CHECK_SQL = SALES_TYPED_CTE + """
SELECT invoice_number, date, item_number, bottles_sold, state_bottle_retail, sale,
       abs(bottles_sold) * state_bottle_retail AS expected_sale,
       sale - abs(bottles_sold) * state_bottle_retail AS difference
FROM sales_typed
WHERE bottles_sold IS NOT NULL AND state_bottle_retail IS NOT NULL AND sale IS NOT NULL
  AND abs(sale - abs(bottles_sold) * state_bottle_retail) > 0.005
"""

COUNTY_REFERENCE_SQL = SALES_TYPED_CTE + """
SELECT county_number, first(county ORDER BY n DESC, county) AS county_name,
       count(*) AS spellings, sum(n)::BIGINT AS lines
FROM (
  SELECT county_number, county, count(*) AS n FROM sales_typed
  WHERE county_number IS NOT NULL AND county IS NOT NULL GROUP BY ALL
) GROUP BY county_number
"""

ITEM_DESCRIPTION_VARIANTS_SQL = SALES_TYPED_CTE + """
SELECT item_number, normal_form, count(*) AS variants, sum(n)::BIGINT AS lines,
       first(item_description ORDER BY n DESC, item_description) AS spelling
FROM (
  SELECT item_number, item_description,
         lower(trim(regexp_replace(item_description, '\\s+', ' ', 'g'))) AS normal_form, count(*) AS n
  FROM sales_typed WHERE item_number IS NOT NULL AND item_description IS NOT NULL
  GROUP BY item_number, item_description
) GROUP BY item_number, normal_form HAVING count(*) >= 2
"""
