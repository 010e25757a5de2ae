"""Column-level functions: parsers, calendar attributes and location coordinates."""

from starmart.functions.calendar import (
    calendar_columns,
    day_of_week,
    iso_week,
    iso_year,
    week_start,
    weekend_flag,
)
from starmart.functions.location import location_format, location_latitude, location_longitude
from starmart.functions.parsing import (
    empty_to_null,
    parse_date,
    parse_decimal,
    parse_float,
    parse_int,
    parse_money,
    strip_non_numeric,
)

__all__ = [
    "calendar_columns", "day_of_week", "iso_week", "iso_year", "week_start", "weekend_flag",
    "location_format", "location_latitude", "location_longitude",
    "empty_to_null", "parse_date", "parse_decimal", "parse_float", "parse_int", "parse_money",
    "strip_non_numeric",
]
