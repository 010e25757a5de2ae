"""DuckDB reference SQL per query, over the input tables registered as views.

Each statement is defined beside the query it states; this module only gathers them.
"""

from __future__ import annotations

from starmart.plans import analytics, assortment, quality, star, versions

ORACLE_SQL: dict[str, str] = {
    "sales_typed": star.SALES_TYPED_ORACLE_SQL,
    "dim_store": star.DIM_STORE_SQL,
    "dim_item": star.DIM_ITEM_SQL,
    "dim_vendor": star.DIM_VENDOR_SQL,
    "dim_city": star.DIM_CITY_SQL,
    "dim_category": star.DIM_CATEGORY_SQL,
    "dim_item_price": star.DIM_ITEM_PRICE_SQL,
    "dim_time": star.DIM_TIME_SQL,
    "fact_orders": star.FACT_ORDERS_SQL,
    "star_join": star.STAR_JOIN_SQL,
    "revenue_by_quarter_category": analytics.REVENUE_BY_QUARTER_CATEGORY_SQL,
    "revenue_by_quarter_category_sql": analytics.REVENUE_BY_QUARTER_CATEGORY_SQL,
    "daily_store_sales": analytics.DAILY_STORE_SALES_SQL,
    "monthly_county_sales": analytics.MONTHLY_COUNTY_SALES_SQL,
    "weekly_sales_iso": analytics.WEEKLY_SALES_ISO_SQL,
    "top_items_by_category_year": analytics.TOP_ITEMS_BY_CATEGORY_YEAR_SQL,
    "vendor_share_by_year": analytics.VENDOR_SHARE_BY_YEAR_SQL,
    "weekend_vs_weekday": analytics.WEEKEND_VS_WEEKDAY_SQL,
    "store_rank_in_city": analytics.STORE_RANK_IN_CITY_SQL,
    "store_running_revenue": analytics.STORE_RUNNING_REVENUE_SQL,
    "statewide_moving_average": analytics.STATEWIDE_MOVING_AVERAGE_SQL,
    "category_yoy_growth": analytics.CATEGORY_YOY_GROWTH_SQL,
    "sales_rollup_calendar": analytics.SALES_ROLLUP_CALENDAR_SQL,
    "category_month_pivot": analytics.CATEGORY_MONTH_PIVOT_SQL,
    "markup_by_category": analytics.MARKUP_BY_CATEGORY_SQL,
    "bottle_size_mix": analytics.BOTTLE_SIZE_MIX_SQL,
    "signed_revenue_by_month": analytics.SIGNED_REVENUE_BY_MONTH_SQL,
    "bad_value_report": quality.BAD_VALUE_REPORT_SQL,
    "null_profile": quality.NULL_PROFILE_SQL,
    "duplicate_lines": quality.DUPLICATE_LINES_SQL,
    "invoice_conflicts": quality.INVOICE_CONFLICTS_SQL,
    "late_lines": quality.LATE_LINES_SQL,
    "dimension_key_conflicts": quality.DIMENSION_KEY_CONFLICTS_SQL,
    "item_price_conflicts": quality.ITEM_PRICE_CONFLICTS_SQL,
    "item_category_conflicts": quality.ITEM_CATEGORY_CONFLICTS_SQL,
    "volume_consistency": quality.VOLUME_CONSISTENCY_SQL,
    "sale_amount_check": quality.SALE_AMOUNT_CHECK_SQL,
    "county_reference": quality.COUNTY_REFERENCE_SQL,
    "item_description_variants": quality.ITEM_DESCRIPTION_VARIANTS_SQL,
    "item_abc_classes": assortment.ITEM_ABC_CLASSES_SQL,
    "versioned_star_build": versions.VERSIONED_STAR_SQL,
    "price_change_response": versions.PRICE_CHANGE_RESPONSE_SQL,
    "license_audit": versions.LICENSE_AUDIT_SQL,
}
