"""Column parsers for the text fields of a sales record.

Every parser is a plain Spark expression (no Python UDF), so it runs inside
whole-stage codegen and never fails a task: unreadable input becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign and digits, optionally followed by ".0", with surrounding white space.
_INT_PATTERN = r"^\s*(-?[0-9]+)(\.0)?\s*$"
# Month/day/year with or without leading zeros.
_MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
# ISO year-month-day.
_ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Signed decimal number.
_DECIMAL_PATTERN = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """Text unchanged, except that an empty string becomes NULL."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def parse_int(c: Column | str) -> Column:
    """32-bit int from '-12', ' 56 ' or '56.0'; anything else, or out of range, is NULL.

    The anchored pattern yields an empty string when it does not match, and an
    empty string casts to NULL, so one regular expression does both jobs.
    """
    return F.regexp_extract(_col(c), _INT_PATTERN, 1).try_cast("int")


def strip_non_numeric(c: Column | str) -> Column:
    """Delete every character except ASCII digits and dots."""
    return F.regexp_replace(_col(c), r"[^0-9.]", "")


def parse_money(c: Column | str) -> Column:
    """Money text to double after stripping all but digits and dots.

    '$1,234.50' is 1234.5; '-$5.00' is 5.0 (cleaning drops the sign, so return lines
    read as positive; signed_revenue_by_month restores it from bottles_sold);
    '1.2.3', '.', 'N/A' and empty text are NULL. After stripping only digits and
    dots remain, and such text casts to a double exactly when it has at least one
    digit and at most one dot.
    """
    return strip_non_numeric(c).try_cast("double")


def parse_float(c: Column | str) -> Column:
    """32-bit float of a signed decimal such as '-4.50'; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_PATTERN), F.trim(c).try_cast("float"))


def parse_decimal(c: Column | str) -> Column:
    """Double of a signed decimal such as '750' or '750.0'; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def parse_date(c: Column | str) -> Column:
    """Date from M/D/YYYY (zero padding optional) or YYYY-MM-DD.

    Impossible dates such as 02/30/2021 and any other text give NULL.
    """
    c = _col(c)
    return (
        F.when(c.rlike(_MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))
        .when(c.rlike(_ISO_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    )
