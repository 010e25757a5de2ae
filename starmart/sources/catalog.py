"""Publishing the star tables in the Spark catalog and reading catalog statistics.

Tables are registered as unmanaged (external) Parquet tables over the directories
the build wrote, so dropping or replacing a registration never touches data.
Column names, order and types come from the written files; comments come from
the declared catalog columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.build import table_path
from starmart.schema import DATABASE, STAR_TABLE_NAMES

PUBLISHED_COLUMNS_SCHEMA = (
    "table_name string, ordinal int, column_name string, data_type string, comment string"
)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_star(
    spark: SparkSession,
    base: str,
    declared: DataFrame | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Create ``database`` if absent and (re)register the eight tables over ``base``.

    ``declared`` holds (table_name, column_name, column_comment) rows; a column
    whose table and name appear there gets that comment. Returns one row per
    registered column with its type and comment.
    """
    comments: dict[tuple[str, str], str] = {}
    if declared is not None:
        # The declarations are catalog metadata (a few dozen rows), read to build DDL text.
        for r in declared.select("table_name", "column_name", "column_comment").distinct().collect():
            comments.setdefault((r.table_name, r.column_name), r.column_comment)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for name in STAR_TABLE_NAMES:
        path = table_path(base, name)
        schema = spark.read.parquet(path).schema
        cols = []
        for i, field in enumerate(schema.fields, start=1):
            dtype = field.dataType.simpleString()
            comment = comments.get((name, field.name))
            ddl = f"`{field.name}` {dtype}"
            if comment is not None:
                ddl += f" COMMENT {_quote(comment)}"
            cols.append(ddl)
            rows.append((name, i, field.name, dtype, comment))
        spark.sql(f"DROP TABLE IF EXISTS {database}.`{name}`")
        spark.sql(
            f"CREATE TABLE {database}.`{name}` ({', '.join(cols)}) USING parquet LOCATION {_quote(path)}"
        )
        spark.catalog.refreshTable(f"{database}.`{name}`")
    return spark.createDataFrame(rows, PUBLISHED_COLUMNS_SCHEMA)


def published_columns(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """The registered columns of the eight tables as the catalog lists them."""
    rows = []
    for name in STAR_TABLE_NAMES:
        for i, col in enumerate(spark.catalog.listColumns(f"{database}.{name}"), start=1):
            rows.append((name, i, col.name, col.dataType, col.description))
    return spark.createDataFrame(rows, PUBLISHED_COLUMNS_SCHEMA)


_STATS_ROWS = re.compile(r"([0-9]+) rows")


def catalog_row_count(spark: SparkSession, table: str, database: str = DATABASE) -> int:
    """Compute table statistics, then read the row count back from the catalog."""
    spark.sql(f"ANALYZE TABLE {database}.`{table}` COMPUTE STATISTICS")
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {database}.`{table}`")
    stats = described.filter(F.col("col_name") == "Statistics").select("data_type").collect()
    if not stats:
        raise RuntimeError(f"no statistics recorded for {database}.{table}")
    match = _STATS_ROWS.search(stats[0][0])
    if not match:
        raise RuntimeError(f"statistics of {database}.{table} hold no row count: {stats[0][0]}")
    return int(match.group(1))


def schema_check(declared: DataFrame, actual: DataFrame) -> DataFrame:
    """Disagreements between declared and produced columns, matched by table and exact name.

    ``declared`` has (table_name, column_name, declared_type); ``actual`` has
    (table_name, column_name, data_type). Gives type_mismatch, missing and
    unexpected rows; agreeing columns give none.
    """
    d = declared.select(
        "table_name", "column_name", F.col("declared_type").alias("expected_type")
    ).distinct()
    a = actual.select("table_name", "column_name", F.col("data_type").alias("actual_type"))
    j = d.join(a, ["table_name", "column_name"], "full")
    status = (
        F.when(F.col("actual_type").isNull(), "missing")
        .when(F.col("expected_type").isNull(), "unexpected")
        .when(F.col("expected_type") != F.col("actual_type"), "type_mismatch")
    )
    return (
        j.withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select("table_name", "column_name", "expected_type", "actual_type", "status")
    )
