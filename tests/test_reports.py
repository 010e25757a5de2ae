"""Reports against rows written by hand, with missing keys, returns and tables without rows."""

import datetime

from starmart.plans.analytics import sales_rollup_calendar
from starmart.plans.models import daily_sales_forecast
from starmart.plans.quality import null_profile

STAR = "year int, quarter int, month int, sale_dollar double"


def test_calendar_rollup(spark):
    rows = [(2021, 1, 1, 5.0), (2021, 1, 1, -9.0), (2021, 1, 2, None), (2022, 4, 12, 1.5), (None, None, None, -2.0)]
    star = spark.createDataFrame(rows, STAR)
    got = {tuple(r) for r in sales_rollup_calendar(star).collect()}
    assert got == {
        ("month", 2021, 1, 1, 2, -4.0), ("month", 2021, 1, 2, 1, 0.0), ("month", 2022, 4, 12, 1, 1.5),
        ("month", None, None, None, 1, -2.0),
        ("quarter", 2021, 1, None, 3, -4.0), ("quarter", 2022, 4, None, 1, 1.5), ("quarter", None, None, None, 1, -2.0),
        ("year", 2021, None, None, 3, -4.0), ("year", 2022, None, None, 1, 1.5), ("year", None, None, None, 1, -2.0),
        ("total", None, None, None, 5, -4.5),
    }
    assert [tuple(r) for r in sales_rollup_calendar(star.limit(0)).collect()] == [("total", None, None, None, 0, 0.0)]


def test_null_profile(spark):
    at = datetime.datetime(2021, 1, 1)
    rows = [("a", at), ("A", at), (" ", None), ("", at), (None, at), ("a", at), ("a ", at)]
    table = spark.createDataFrame(rows, "name string, received_at timestamp")
    assert {tuple(r) for r in null_profile(table).collect()} == {("name", 7, 3, 3), ("received_at", 7, 1, 1)}
    assert {tuple(r) for r in null_profile(table.limit(0)).collect()} == {("name", 0, 0, 0), ("received_at", 0, 0, 0)}


def test_no_history_has_no_forecast(spark):
    fact = spark.createDataFrame([], "date date, sale_dollar double")
    forecast = daily_sales_forecast(fact)
    assert forecast.columns == ["date", "forecast"] and forecast.count() == 0
