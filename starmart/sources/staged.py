"""Typing the staged text extract by the fixed 24-field sales layout.

The staged extract (``liquor_sales``) holds every field as text exactly as the
source files spelled it, plus the delivery file and its arrival time. Typing is a
single projection of built-in expressions: no row is dropped, unreadable values
become NULL, and Catalyst prunes the fields a downstream query does not use
before the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import (
    empty_to_null,
    parse_date,
    parse_float,
    parse_int,
    parse_money,
)
from starmart.schema import (
    DATE_FIELDS,
    FLOAT_FIELDS,
    INT_FIELDS,
    MONEY_FIELDS,
    SALES_COLUMNS,
)


def typed_field(name: str, raw: Column) -> Column:
    """The typed value of sale field ``name`` from its raw text."""
    if name in DATE_FIELDS:
        return parse_date(raw)
    if name in INT_FIELDS:
        return parse_int(raw)
    if name in MONEY_FIELDS:
        return parse_money(raw)
    if name in FLOAT_FIELDS:
        return parse_float(raw)
    return empty_to_null(raw)


def type_sales(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the 24 text sale fields of ``raw``; ``keep`` lists extra columns to carry along."""
    keep = keep or []
    cols = [typed_field(n, F.col(n)).alias(n) for n in SALES_COLUMNS]
    return raw.select(*cols, *[F.col(k) for k in keep])


def sales_typed(liquor_sales: DataFrame) -> DataFrame:
    """One row per staged row, repeats kept, with the 24 typed sale fields in source order."""
    return type_sales(liquor_sales)


def duckdb_typed_expr(name: str) -> str:
    c = f'"{name}"'
    if name in DATE_FIELDS:
        return (
            f"CASE WHEN regexp_full_match({c}, '([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})') "
            f"THEN try_strptime({c}, '%m/%d/%Y')::DATE "
            f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
        )
    if name in INT_FIELDS:
        return (
            f"CASE WHEN regexp_full_match({c}, '\\s*-?[0-9]+(\\.0)?\\s*') "
            f"THEN try_cast(regexp_extract({c}, '-?[0-9]+') AS INTEGER) END"
        )
    if name in MONEY_FIELDS:
        s = f"regexp_replace({c}, '[^0-9.]', '', 'g')"
        return (
            f"CASE WHEN regexp_full_match({s}, '[0-9]+\\.?[0-9]*|\\.[0-9]+') "
            f"THEN try_cast({s} AS DOUBLE) END"
        )
    if name in FLOAT_FIELDS:
        return (
            f"CASE WHEN regexp_full_match({c}, '\\s*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*') "
            f"THEN try_cast(trim({c}) AS FLOAT) END"
        )
    return f"nullif({c}, '')"


# DuckDB SQL stating the typed sales view over the staged extract; other reference
# queries start from it as a common table expression.
SALES_TYPED_SQL = "SELECT " + ",\n       ".join(
    f"{duckdb_typed_expr(n)} AS {n}" for n in SALES_COLUMNS
) + "\nFROM liquor_sales"

SALES_TYPED_CTE = f"WITH sales_typed AS (\n{SALES_TYPED_SQL}\n)\n"
