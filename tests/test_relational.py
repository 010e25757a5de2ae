import pytest
from pyspark.sql import functions as F

from starmart.operators.relational import (
    dedup_by_key,
    first_by_key,
    in_list_flag,
    normalize_column_names,
)


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Invoice Number` int, `Store Number` int")
    assert normalize_column_names(df).columns == ["invoice_number", "store_number"]
    clash = spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_column_names(clash)


def test_first_by_key_keeps_whole_rows_nulls_last(spark):
    # Made-up prices: the lowest cost wins, then the lowest retail; NULLs sort last.
    df = spark.createDataFrame(
        [(1, 10.0, 15.0), (1, 9.0, 16.0), (1, None, 1.0), (2, None, None), (2, 5.0, None), (3, 4.0, 2.0), (3, 4.0, None)],
        "k int, cost double, retail double",
    )
    got = {r.k: (r.cost, r.retail) for r in first_by_key(df, ["k"], ["cost", "retail"]).collect()}
    assert got == {1: (9.0, 16.0), 2: (5.0, None), 3: (4.0, 2.0)}


def test_dedup_by_key_is_order_independent(spark):
    rows = [(1, "b", 2), (1, "a", 3), (2, None, 1), (2, "z", 1)]
    df = spark.createDataFrame(rows, "k int, name string, v int")
    a = sorted(map(tuple, dedup_by_key(df, ["k"], ["name"]).collect()))
    b = sorted(map(tuple, dedup_by_key(df.repartition(3).orderBy(F.rand(1)), ["k"], ["name"]).collect()))
    assert a == b == [(1, "a", 3), (2, "z", 1)]


def test_in_list_flag(spark):
    df = spark.createDataFrame([(1,), (7,), (3,), (None,)], "d int")
    assert [r[0] for r in df.select(in_list_flag("d", [1, 7])).collect()] == [1, 1, 0, None]
