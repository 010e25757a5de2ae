"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The input folder holds ``liquor_sales.parquet`` (the staged text extract),
``sales_drop_files.parquet`` (raw CSV deliveries, one row per file) and
``declared_columns.parquet`` (catalog declarations of the star tables). Jobs
that publish tables write each run to a new folder below
``<spark.sql.warehouse.dir>/liquor_mart``, so runs never disturb one another.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import analytics, build, star
from starmart.schema import DATABASE
from starmart.sources import catalog
from starmart.sources.sinks import warehouse_root
from starmart.sources.staged import sales_typed as type_sales_frame
from starmart.sources.tables import read_table


#: Held from registering the shared table names until what is read through them is resolved.
CATALOG = threading.RLock()


def new_base(spark: SparkSession) -> str:
    """A new directory for one run's star tables."""
    return f"{warehouse_root(spark)}/{DATABASE}/{uuid.uuid4().hex}"


def publish_catalog(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """Build the star under ``base`` and register its tables with their declared comments."""
    build.publish_star(typed_sales(spark, tables_dir), base)
    declared = read_table(spark, tables_dir, "declared_columns")
    with CATALOG:
        return catalog.register_star(spark, base, declared)


def typed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_sales_frame(read_table(spark, tables_dir, "liquor_sales"))


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_orders(typed_sales(spark, tables_dir))


def star_rows(spark: SparkSession, tables_dir: str, attach: list[str] | None = None) -> DataFrame:
    return star.star_view(typed_sales(spark, tables_dir), attach)


# ---- typing and the eight tables -------------------------------------------------

def sales_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row typed by the fixed 24-field layout; unreadable values are NULL."""
    return typed_sales(spark, tables_dir)


def dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store dimension: distinct (store_number, store_name, address, store_location) tuples."""
    return star.dim_store(typed_sales(spark, tables_dir))


def dim_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item dimension: distinct (item_number, item_description) pairs."""
    return star.dim_item(typed_sales(spark, tables_dir))


def dim_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor dimension: distinct (vendor_number, vendor_name) pairs."""
    return star.dim_vendor(typed_sales(spark, tables_dir))


def dim_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City dimension: distinct (zip_code, city) pairs."""
    return star.dim_city(typed_sales(spark, tables_dir))


def dim_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category dimension: distinct (category, category_name) pairs."""
    return star.dim_category(typed_sales(spark, tables_dir))


def dim_item_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price history: one whole line's cost and retail price per item and sale day."""
    return star.dim_item_price(typed_sales(spark, tables_dir))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar: each sale date that occurs with weekend flag, year, month and quarter."""
    return star.dim_time(typed_sales(spark, tables_dir))


def fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders fact: every line with its natural keys and three measures, repeats kept."""
    return fact(spark, tables_dir)


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row with store, item, vendor, city, category and calendar attributes."""
    return star_rows(spark, tables_dir)


# ---- build, catalog and checks over the published tables -----------------------------

def star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the staged extract and publish the eight star tables; returns the row-count audit."""
    return build.publish_star(typed_sales(spark, tables_dir), new_base(spark))


def star_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star tables' columns and types as data, without building them."""
    return build.star_schema_report(typed_sales(spark, tables_dir))


def catalog_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star and register its tables in database liquor_mart with declared comments."""
    return publish_catalog(spark, tables_dir, new_base(spark))


def orders_row_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star, compute statistics of liquor_mart.orders and write its row count as text."""
    from starmart.sources.sinks import write_text_line

    base = new_base(spark)
    with CATALOG:
        publish_catalog(spark, tables_dir, base)
        n = catalog.catalog_row_count(spark, "orders", DATABASE)
    write_text_line(spark, str(n), f"{base}/row_count.txt")
    return spark.createDataFrame(
        [(DATABASE, "orders", n)], "database_name string, table_name string, row_count bigint"
    )


def schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared catalog columns versus the columns the build produces."""
    declared = read_table(spark, tables_dir, "declared_columns")
    return catalog.schema_check(declared, star_schema_report(spark, tables_dir))


def fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star, then reconcile the written orders directory with the staged lines per date."""
    base = new_base(spark)
    build.publish_star(typed_sales(spark, tables_dir), base)
    orders = spark.read.parquet(build.table_path(base, "orders"))
    return build.fact_reconciliation(typed_sales(spark, tables_dir), orders)


def revenue_by_quarter_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, bottles and revenue per calendar year, quarter and category name."""
    return analytics.revenue_by_quarter_category(star_rows(spark, tables_dir, ["category"]))


def revenue_by_quarter_category_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same report as SQL over the tables registered in liquor_mart."""
    with CATALOG:
        catalog_publish(spark, tables_dir)
        return spark.sql(analytics.REVENUE_BY_QUARTER_CATEGORY_CATALOG_SQL)


# ---- analyst reports ------------------------------------------------------------------

def daily_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, bottles, litres and revenue per store and sale day."""
    return analytics.daily_store_sales(fact(spark, tables_dir))


def monthly_county_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, revenue, litres and selling stores per county number and month."""
    return analytics.monthly_county_sales(fact(spark, tables_dir))


def weekly_sales_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statewide lines, revenue and trading days per ISO week."""
    return analytics.weekly_sales_iso(fact(spark, tables_dir))


def top_items_by_category_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-selling items by revenue per category name and year."""
    return analytics.top_items_by_category_year(star_rows(spark, tables_dir, ["item", "category"]))


def vendor_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's revenue and share of its year's revenue."""
    return analytics.vendor_share_by_year(star_rows(spark, tables_dir, ["vendor"]))


def weekend_vs_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend against weekday trade per year, with revenue per trading day."""
    return analytics.weekend_vs_weekday(star_rows(spark, tables_dir, []))


def store_rank_in_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of stores by yearly revenue within their city."""
    return analytics.store_rank_in_city(star_rows(spark, tables_dir, ["city"]))


def store_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per store and its running total over the store's sale days."""
    return analytics.store_running_revenue(fact(spark, tables_dir))


def statewide_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statewide revenue with its trailing seven-day average."""
    return analytics.statewide_moving_average(fact(spark, tables_dir))


def category_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category name and year with year-over-year growth."""
    return analytics.category_yoy_growth(star_rows(spark, tables_dir, ["category"]))


def sales_rollup_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and revenue rolled up from month to quarter, year and total."""
    return analytics.sales_rollup_calendar(star_rows(spark, tables_dir, []))


def category_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category name and year with one column per month."""
    return analytics.category_month_pivot(star_rows(spark, tables_dir, ["category"]))


def markup_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, min and max retail markup over state cost per category code and year."""
    return analytics.markup_by_category(typed_sales(spark, tables_dir))


def bottle_size_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, bottles, litres, revenue and revenue share per bottle size and year."""
    return analytics.bottle_size_mix(typed_sales(spark, tables_dir))


def signed_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross sales, returns and net revenue per month, signs restored."""
    return analytics.signed_revenue_by_month(typed_sales(spark, tables_dir))


# ---- raw CSV deliveries --------------------------------------------------------------

def _drop_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_drop_files")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered CSV record typed by the fixed 24-field layout."""
    from starmart.sources import csv_bodies

    return csv_bodies.csv_scan(_drop_files(spark, tables_dir))


def csv_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered records that are short, long or cut off inside a quoted field."""
    from starmart.sources import csv_bodies

    return csv_bodies.csv_record_quarantine(_drop_files(spark, tables_dir))


def csv_header_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's header names normalized and checked against the fixed layout."""
    from starmart.sources import csv_bodies

    return csv_bodies.csv_header_names(_drop_files(spark, tables_dir))


def drop_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load manifest of the delivered files."""
    from starmart.plans import deliveries

    return deliveries.drop_file_inventory(_drop_files(spark, tables_dir))


def restated_drop_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines each restatement removed or added compared with its first delivery."""
    from starmart.plans import deliveries

    return deliveries.restated_drop_changes(_drop_files(spark, tables_dir))


def star_build_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star from the raw CSV deliveries (latest revision of each file)."""
    from starmart.plans import deliveries

    return deliveries.build_star_from_csv(_drop_files(spark, tables_dir), new_base(spark))


# ---- data-quality reports ------------------------------------------------------------

def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw staged extract."""
    return read_table(spark, tables_dir, "liquor_sales")


def bad_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values of typed fields that cannot be read, with counts."""
    from starmart.plans import quality

    return quality.bad_value_report(_staged(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and distinct value counts for every staged column."""
    from starmart.plans import quality

    return quality.null_profile(_staged(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines delivered more than once."""
    from starmart.plans import quality

    return quality.duplicate_lines(_staged(spark, tables_dir))


def invoice_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers reused on lines with different content."""
    from starmart.plans import quality

    return quality.invoice_conflicts(_staged(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery lateness per staged source file."""
    from starmart.plans import quality

    return quality.late_lines(_staged(spark, tables_dir))


def dimension_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension identifiers that are not unique because attributes drift."""
    from starmart.plans import quality

    return quality.dimension_key_conflicts(typed_sales(spark, tables_dir))


def item_price_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-days with more than one cost and retail pair."""
    from starmart.plans import quality

    return quality.item_price_conflicts(typed_sales(spark, tables_dir))


def item_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items sold under more than one category code."""
    from starmart.plans import quality

    return quality.item_category_conflicts(typed_sales(spark, tables_dir))


def volume_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose litres or gallons disagree with bottles and bottle size."""
    from starmart.plans import quality

    return quality.volume_consistency(typed_sales(spark, tables_dir))


def sale_amount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose sale differs from bottles times retail price."""
    from starmart.plans import quality

    return quality.sale_amount_check(typed_sales(spark, tables_dir))


def county_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical county names with spelling variants."""
    from starmart.plans import quality

    return quality.county_reference(typed_sales(spark, tables_dir))


def item_description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item descriptions differing only in case or white space."""
    from starmart.plans import quality

    return quality.item_description_variants(typed_sales(spark, tables_dir))


# ---- histories and entity reports ----------------------------------------------------

def item_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods of each item's price pair."""
    from starmart.plans import history

    return history.item_price_history(typed_sales(spark, tables_dir))


def store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slowly changing store dimension with validity dates."""
    from starmart.plans import history

    return history.store_history(typed_sales(spark, tables_dir))


def new_items_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items by month of first sale with the running total."""
    from starmart.plans import history

    return history.new_items_by_month(typed_sales(spark, tables_dir))


def store_activity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of more than 30 days without purchases per store."""
    from starmart.plans import history

    return history.store_activity_gaps(typed_sales(spark, tables_dir))


def vendor_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's names with first and last dates of use."""
    from starmart.plans import history

    return history.vendor_name_history(typed_sales(spark, tables_dir))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines rolled up to orders."""
    from starmart.plans import history

    return history.order_totals(typed_sales(spark, tables_dir))


def item_pair_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs bought together on at least five orders."""
    from starmart.plans import history

    return history.item_pair_affinity(typed_sales(spark, tables_dir))


def store_location_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates read from each distinct store location text."""
    from starmart.plans import history

    return history.store_location_parse(_staged(spark, tables_dir))


def store_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One map position per store."""
    from starmart.plans import history

    return history.store_coordinates(typed_sales(spark, tables_dir))


# ---- approximate aggregates and sampling ---------------------------------------------

def approx_distinct_items_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct items each store bought (HyperLogLog++)."""
    from starmart.operators.approx import approx_distinct_per_group
    from pyspark.sql import functions as F

    f = fact(spark, tables_dir).filter(F.col("store_number").isNotNull() & F.col("item_number").isNotNull())
    return approx_distinct_per_group(f, ["store_number"], "item_number", "items_estimate")


def approx_sale_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of line sale amounts per category."""
    from starmart.operators.approx import approx_quantiles_per_group
    from pyspark.sql import functions as F

    f = fact(spark, tables_dir).filter(F.col("sale_dollar").isNotNull())
    return approx_quantiles_per_group(
        f, ["category_number"], "sale_dollar", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items on at least one percent of all sales lines."""
    from starmart.operators.approx import heavy_hitters

    return heavy_hitters(fact(spark, tables_dir), "item_number", 0.01, "lines_estimate")


def stratified_line_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible one-percent sample of fact rows, every store sampled at the same rate."""
    from starmart.operators.approx import stratified_sample

    return stratified_sample(fact(spark, tables_dir), 0.01, seed=20240101)


# ---- graphs and models ---------------------------------------------------------------

def store_address_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store numbers grouped into shops linked by shared address and zip code."""
    from starmart.plans import models

    return models.store_address_components(typed_sales(spark, tables_dir))


def store_location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means sales territories over store positions."""
    from starmart.plans import models

    return models.store_location_clusters(typed_sales(spark, tables_dir))


def daily_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statewide daily revenue forecast for the last quarter of the history."""
    from starmart.plans import models

    return models.daily_sales_forecast(fact(spark, tables_dir))


def store_item_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly bottles per store and item for the next four weeks."""
    from starmart.plans import models

    return models.store_item_demand_forecast(fact(spark, tables_dir))


def category_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category codes for sales lines that lack one."""
    from starmart.plans import models

    return models.category_imputation(typed_sales(spark, tables_dir))


def weekly_store_item_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly demand forecast against the sales of December 2022, per store, item and week."""
    from starmart.plans import models

    return models.store_item_backtest(fact(spark, tables_dir), "2022-12-05")


# ---- versions, assortment and ledger ---------------------------------------------------

def versioned_star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a star whose sales keep their day's store version and price; sales per store version."""
    from starmart.plans import versions

    return versions.sales_by_store_version(versions.publish_versions(typed_sales(spark, tables_dir), new_base(spark)))


def price_change_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bottles sold in the four weeks before and after each lasting retail price change."""
    from starmart.plans import versions

    return versions.price_change_response(typed_sales(spark, tables_dir))


def license_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by store and the licence that covered them; sales without one are written as a table."""
    from starmart.plans import versions

    return versions.license_audit(fact(spark, tables_dir), read_table(spark, tables_dir, "store_licenses"), new_base(spark))


def item_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items ranked by revenue, in classes A, B and C by their cumulative share."""
    from starmart.plans import assortment

    return assortment.item_abc_classes(fact(spark, tables_dir))


def store_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores by the quarter of their first purchase, and how many still buy in each later quarter."""
    from starmart.plans import history

    return history.store_cohort_retention(fact(spark, tables_dir))


def sales_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale line of the staged extract and the CSV deliveries once, returns negative."""
    from starmart.plans import ledger

    return ledger.sales_ledger(_staged(spark, tables_dir), _drop_files(spark, tables_dir), new_base(spark))


# ---- incremental loads ---------------------------------------------------------------

def daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the CSV deliveries one at a time to a date-partitioned star; per-date summary."""
    from starmart.plans import incremental

    files = read_table(spark, tables_dir, "sales_drop_files")
    return incremental.daily_load(files, f"{warehouse_root(spark)}/{DATABASE}_daily/{uuid.uuid4().hex}")
