"""Reusable relational building blocks.

All are compositions of built-in DataFrame operators. Grouped reductions take the
distinct tuples first and ``min(struct(...))`` of these: a hot key (one store with a
large share of all rows) is collapsed before the shuffle, and only the distinct
tuples are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.sinks import ensure_checkpoint_dir

#: Largest table that joins send to every executor, as text.
BROADCAST_BYTES = 64 * 1024 * 1024


def project(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the listed columns in the listed order."""
    return df.select(*cols)


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct tuples of ``cols``; NULL equals NULL, text compared exactly."""
    return df.select(*cols).distinct()


def nulls_last_key(cols: list[str], descending: list[bool] | None = None) -> Column:
    """A struct that sorts ascending like ``ORDER BY c1 NULLS LAST, c2 NULLS LAST, ...``.

    Strings compare by UTF-8 bytes, which is code point order. A column flagged in
    ``descending`` is negated, so it must be numeric.
    """
    descending = descending or [False] * len(cols)
    parts: list[Column] = []
    for i, (c, desc) in enumerate(zip(cols, descending)):
        value = -F.col(c) if desc else F.col(c)
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(value.alias(f"v{i}"))
    return F.struct(*parts)


def first_by_key(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    carry: list[str] | None = None,
    drop_null_keys: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row smallest by ``order_by`` (NULLs last).

    ``carry`` lists further columns taken from that same row. The result holds
    ``keys``, then ``order_by``, then ``carry``. Values of one output row always
    come from one input row. Ties on ``order_by`` are broken by ``carry`` values.
    """
    carry = carry or []
    payload = order_by + [c for c in carry if c not in order_by]
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.filter(F.col(k).isNotNull())
    best = F.min(
        F.struct(nulls_last_key(payload).alias("k"), F.struct(*[F.col(c) for c in payload]).alias("row"))
    ).alias("_best")
    # distinct tuples first: that is a hash aggregate, so only the few that remain are sorted
    out = src.select(*keys, *[c for c in payload if c not in keys]).distinct().groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.row.{c}").alias(c) for c in payload])


def dedup_by_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep one whole row per key, chosen deterministically by ``order_by`` (NULLs last)."""
    others = [c for c in df.columns if c not in keys and c not in order_by]
    out = first_by_key(df, keys, order_by, carry=others)
    return out.select(*df.columns)


def count_rows(df: DataFrame) -> int:
    """Exact row count."""
    return df.count()


def in_list_flag(c: Column | str, values: list) -> Column:
    """1 when the value is in ``values``, 0 when not, NULL for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isin(*values).cast("int")


def normalize_name(name: str) -> str:
    """Header text to column name: lower-case, spaces to underscores."""
    return name.lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column by ``normalize_name``; refuse names that collide."""
    names = [normalize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"column names collide after normalization: {dupes}")
    return df.toDF(*names)


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its measured size proves it small.

    The frame is written to the checkpoint folder and measured there, so it holds the
    input as it is now. Above ``max_bytes`` the join falls back to a shuffle join with
    adaptive skew handling.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
