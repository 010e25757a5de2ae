import datetime

import pytest
from pyspark.sql import functions as F

from starmart.functions import calendar_columns, iso_week, iso_year, parse_date, parse_int, parse_money
from starmart.functions.location import location_format, location_latitude, location_longitude
from starmart.functions.parsing import parse_decimal, parse_float


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_money(spark):
    vals = ["$18.09", "$1,234.50", "-$5.00", "($5.00)", "5.", "1.234,56", "1e3", "$.50", "N/A", "", None, "1.2.3", "."]
    want = [18.09, 1234.5, 5.0, 5.0, 5.0, 1.23456, 13.0, 0.5, None, None, None, None, None]
    assert _eval(spark, vals, parse_money) == want


def test_int(spark):
    vals = ["56", "56.0", " 7 ", "-12", "007", "x12", "12.5", "", None, "99999999999", "2147483647", "-0", "1.00"]
    want = [56, 56, 7, -12, 7, None, None, None, None, None, 2147483647, 0, None]
    assert _eval(spark, vals, parse_int) == want


def test_date(spark):
    vals = ["11/20/2015", "1/1/2016", "02/30/2016", "2016-02-29", "2016-2-9", "TBD", "", None, "13/01/2020", "1/7/19"]
    want = [
        datetime.date(2015, 11, 20), datetime.date(2016, 1, 1), None, datetime.date(2016, 2, 29),
        None, None, None, None, None, None,
    ]
    assert _eval(spark, vals, parse_date) == want


def test_float_and_decimal(spark):
    assert _eval(spark, ["4.50", "-1.25", "abc", "", "+2", None], parse_float) == [4.5, -1.25, None, None, 2.0, None]
    assert _eval(spark, ["750", "750.0", " 1750 ", "1.75L", None], parse_decimal) == [750.0, 750.0, 1750.0, None, None]


@pytest.mark.parametrize(
    "day,dow_weekend,year,month,quarter,week,isoyear",
    [
        (datetime.date(2014, 12, 29), 0, 2014, 12, 4, 1, 2015),
        (datetime.date(2015, 11, 20), 0, 2015, 11, 4, 47, 2015),
        (datetime.date(2015, 11, 21), 1, 2015, 11, 4, 47, 2015),
        (datetime.date(2015, 11, 22), 1, 2015, 11, 4, 47, 2015),
        (datetime.date(2016, 1, 1), 0, 2016, 1, 1, 53, 2015),
        (datetime.date(2016, 2, 29), 0, 2016, 2, 1, 9, 2016),
        (datetime.date(2019, 12, 30), 0, 2019, 12, 4, 1, 2020),
    ],
)
def test_calendar(spark, day, dow_weekend, year, month, quarter, week, isoyear):
    df = spark.createDataFrame([(day,)], "d date")
    cols = calendar_columns("d")
    row = df.select(*[c.alias(k) for k, c in cols.items()], iso_week("d").alias("w"), iso_year("d").alias("y")).first()
    assert (row.weekend, row.year, row.month, row.quarter, row.w, row.y) == (dow_weekend, year, month, quarter, week, isoyear)


def test_calendar_null(spark):
    df = spark.createDataFrame([(None,)], "d date")
    row = df.select(*[c.alias(k) for k, c in calendar_columns("d").items()]).first()
    assert tuple(row) == (None, None, None, None)


def test_location_forms(spark):
    vals = [
        "1403 PARK AVE\nWILPELBY 50000\n(40.43397, -91.5)",
        "POINT (-96.01243 42.5)",
        "  POINT(-90 41.25) ",
        "somewhere",
        "(41.0, -90.0)",
    ]
    assert _eval(spark, vals, location_format) == ["block", "point", "point", "other", "block"]
    assert _eval(spark, vals, location_latitude) == [40.43397, 42.5, 41.25, None, 41.0]
    assert _eval(spark, vals, location_longitude) == [-91.5, -96.01243, -90.0, None, -90.0]
