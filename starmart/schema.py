"""Fixed record layout of the flat sales file and the star tables built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 fields of a flat sales record, in file order, with the type each is read as.
SALES_FIELDS: list[tuple[str, T.DataType]] = [
    ("invoice_number", T.StringType()),
    ("date", T.DateType()),
    ("store_number", T.IntegerType()),
    ("store_name", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("zip_code", T.StringType()),
    ("store_location", T.StringType()),
    ("county_number", T.IntegerType()),
    ("county", T.StringType()),
    ("category", T.IntegerType()),
    ("category_name", T.StringType()),
    ("vendor_number", T.IntegerType()),
    ("vendor_name", T.StringType()),
    ("item_number", T.IntegerType()),
    ("item_description", T.StringType()),
    ("pack", T.IntegerType()),
    ("bottle_volume", T.StringType()),
    ("state_bottle_cost", T.DoubleType()),
    ("state_bottle_retail", T.DoubleType()),
    ("bottles_sold", T.IntegerType()),
    ("sale", T.DoubleType()),
    ("volume_sold_liters", T.FloatType()),
    ("volume_sold_gallons", T.FloatType()),
]

SALES_COLUMNS: list[str] = [name for name, _ in SALES_FIELDS]

SALES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALES_FIELDS])

# Raw form: every field as text, the way a CSV delivery or the staged extract holds it.
RAW_SALES_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in SALES_COLUMNS])

INT_FIELDS = [n for n, t in SALES_FIELDS if isinstance(t, T.IntegerType)]
MONEY_FIELDS = ["state_bottle_cost", "state_bottle_retail", "sale"]
FLOAT_FIELDS = ["volume_sold_liters", "volume_sold_gallons"]
DATE_FIELDS = ["date"]
TEXT_FIELDS = [n for n, t in SALES_FIELDS if isinstance(t, T.StringType)]

# Star tables in publication order: name, output directory, column list.
STAR_TABLES: list[tuple[str, str, list[str]]] = [
    ("store", "store_table.parquet", ["store_number", "store_name", "address", "store_location"]),
    ("item", "item_table.parquet", ["item_number", "item_description"]),
    ("vendor", "vendor_table.parquet", ["vendor_number", "vendor_name"]),
    ("city", "city_table.parquet", ["zip_code", "city"]),
    ("category", "category_table.parquet", ["category", "category_name"]),
    (
        "item_price",
        "item_price_table.parquet",
        ["item_number", "date", "state_bottle_cost_dollar", "state_bottle_retail_dollar"],
    ),
    ("time", "time_table.parquet", ["date", "weekend", "year", "month", "quarter"]),
    (
        "orders",
        "order_fact.parquet",
        [
            "invoice_number", "date", "store_number", "zip_code", "county_number",
            "vendor_number", "item_number", "category_number", "bottles_sold",
            "sale_dollar", "volume_sold_liters",
        ],
    ),
]

STAR_TABLE_NAMES = [name for name, _, _ in STAR_TABLES]
STAR_DIRECTORIES = {name: directory for name, directory, _ in STAR_TABLES}
STAR_COLUMNS = {name: cols for name, _, cols in STAR_TABLES}

# The schema every star table must have before anything is written.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "store": T.StructType([
        T.StructField("store_number", T.IntegerType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("store_location", T.StringType()),
    ]),
    "item": T.StructType([
        T.StructField("item_number", T.IntegerType()),
        T.StructField("item_description", T.StringType()),
    ]),
    "vendor": T.StructType([
        T.StructField("vendor_number", T.IntegerType()),
        T.StructField("vendor_name", T.StringType()),
    ]),
    "city": T.StructType([
        T.StructField("zip_code", T.StringType()),
        T.StructField("city", T.StringType()),
    ]),
    "category": T.StructType([
        T.StructField("category", T.IntegerType()),
        T.StructField("category_name", T.StringType()),
    ]),
    "item_price": T.StructType([
        T.StructField("item_number", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("state_bottle_cost_dollar", T.DoubleType()),
        T.StructField("state_bottle_retail_dollar", T.DoubleType()),
    ]),
    "time": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("weekend", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
    ]),
    "orders": T.StructType([
        T.StructField("invoice_number", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("store_number", T.IntegerType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("county_number", T.IntegerType()),
        T.StructField("vendor_number", T.IntegerType()),
        T.StructField("item_number", T.IntegerType()),
        T.StructField("category_number", T.IntegerType()),
        T.StructField("bottles_sold", T.IntegerType()),
        T.StructField("sale_dollar", T.DoubleType()),
        T.StructField("volume_sold_liters", T.FloatType()),
    ]),
}

DATABASE = "liquor_mart"

LITERS_PER_GALLON = 3.785411784
