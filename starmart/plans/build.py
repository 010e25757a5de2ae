"""Publishing the star: stage typed lines once, gate schemas, write eight tables, audit.

Laws the build keeps:

* Lines are typed once per build: the typed frame is persisted and all eight
  tables are derived from it.
* All eight schemas are checked before the first write; a wrong schema fails
  the build without touching any published directory.
* Each table replaces its directory. Readers can meet an empty directory while it
  is replaced, so a build that others read from should go to a new ``base``.
* Row counts come from observing the writes themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.relational import distinct_rows
from starmart.plans.star import STAR_BUILDERS
from starmart.schema import STAR_DIRECTORIES, STAR_SCHEMAS, STAR_TABLE_NAMES, STAR_TABLES
from starmart.sources.sinks import write_parquet_overwrite

AUDIT_SCHEMA = "table_name string, row_count bigint"
SCHEMA_REPORT_SCHEMA = "table_name string, ordinal int, column_name string, data_type string"


class StarSchemaError(ValueError):
    """A star table does not have the columns and types it must be published with."""


class TableSpec(NamedTuple):
    """A table to publish: its name, its columns in order, and its directory below the base path.

    A name of the star (such as ``time``) means that table, derived columns and all. Any other
    table holds the distinct tuples of sale fields; NULL equals NULL and text is compared exactly.
    """

    name: str
    columns: Sequence[str]
    directory: str

    def build(self, sales: DataFrame) -> DataFrame:
        source = STAR_BUILDERS[self.name](sales) if self.name in STAR_BUILDERS else sales
        unknown = [c for c in self.columns if c not in source.columns]
        if unknown or not self.columns:
            raise StarSchemaError(f"{self.name}: unknown columns {unknown}" if unknown else f"{self.name}: no columns")
        if self.name in STAR_BUILDERS:
            return source.select(*self.columns)
        return distinct_rows(source, list(self.columns))


#: The star as a specification, to be published as it is or with other tables beside it.
STAR_SPEC = [TableSpec(name, columns, directory) for name, directory, columns in STAR_TABLES]


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{STAR_DIRECTORIES[table]}"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_star_schemas(tables: dict[str, DataFrame]) -> None:
    """Raise StarSchemaError unless every table has exactly its published columns and types."""
    problems = []
    for name in STAR_TABLE_NAMES:
        want = _shape(STAR_SCHEMAS[name])
        got = _shape(tables[name].schema)
        if want != got:
            problems.append(f"{name}: expected {want}, got {got}")
    if problems:
        raise StarSchemaError("; ".join(problems))


def stage_typed(typed: DataFrame) -> DataFrame:
    """Type the lines once for all eight tables.

    The typed frame is persisted (memory, spilling to disk); the first table
    write materializes it and the others read the persisted blocks. A lost
    block is recomputed from the source for that partition only.
    """
    return typed.persist(StorageLevel.MEMORY_AND_DISK)


def star_tables(typed: DataFrame) -> dict[str, DataFrame]:
    """The eight star tables of a typed sales frame, unwritten."""
    return {name: STAR_BUILDERS[name](typed) for name in STAR_TABLE_NAMES}


def check_spec(typed: DataFrame, spec: Sequence[TableSpec]) -> None:
    """Raise StarSchemaError if a table can't be built, or if two would share a name or a directory."""
    problems = []
    for field in ("name", "directory"):
        used = [getattr(table, field) for table in spec]
        problems += [f"{field} {value!r} is used twice" for value in sorted({v for v in used if used.count(v) > 1})]
    for table in spec:
        try:
            table.build(typed)
        except StarSchemaError as error:
            problems.append(str(error))
    if problems:
        raise StarSchemaError("; ".join(problems))


def publish_tables(typed: DataFrame, base: str, spec: Sequence[TableSpec], parallel_writes: int = 8) -> DataFrame:
    """Check, build, write and audit the tables of ``spec`` under ``base``; nothing is written if one is wrong.

    Returns the audit: one row per table with the number of rows written to it.
    Independent table writes are submitted concurrently so that small
    dimensions do not leave the cluster idle between jobs.
    """
    check_spec(typed, spec)
    staged = stage_typed(typed)

    def write(table: TableSpec) -> tuple[str, int]:
        return table.name, write_parquet_overwrite(table.build(staged), f"{base.rstrip('/')}/{table.directory}")

    try:
        # The fact is written first: it reads every typed row, which fills the
        # persisted copy that the other writes then share.
        ordered = sorted(spec, key=lambda table: table.name != "orders")
        counts = dict(map(write, ordered[:1]))
        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            counts.update(pool.map(write, ordered[1:]))
    finally:
        staged.unpersist()
    return typed.sparkSession.createDataFrame([(table.name, counts[table.name]) for table in spec], AUDIT_SCHEMA)


def publish_star(typed: DataFrame, base: str, parallel_writes: int = 8) -> DataFrame:
    """Publish the eight star tables under ``base``, after checking their columns and types; returns the audit."""
    check_star_schemas(star_tables(typed))
    return publish_tables(typed, base, STAR_SPEC, parallel_writes)


def read_star(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The published star tables read back from ``base``."""
    return {name: spark.read.parquet(table_path(base, name)) for name in STAR_TABLE_NAMES}


def schema_rows(tables: dict[str, T.StructType]) -> list[tuple[str, int, str, str]]:
    rows = []
    for name in STAR_TABLE_NAMES:
        for i, field in enumerate(tables[name].fields, start=1):
            rows.append((name, i, field.name, field.dataType.simpleString()))
    return rows


def star_schema_report(typed: DataFrame) -> DataFrame:
    """Columns and types of the eight tables as data, in table order; nothing is written."""
    schemas = {name: df.schema for name, df in star_tables(typed).items()}
    return typed.sparkSession.createDataFrame(schema_rows(schemas), SCHEMA_REPORT_SCHEMA)


def fact_reconciliation(staged_typed: DataFrame, published_orders: DataFrame) -> DataFrame:
    """Per sale date, compare line counts and money totals of the staged lines and the fact."""
    staged = staged_typed.groupBy("date").agg(
        F.count(F.lit(1)).alias("staged_lines"),
        F.coalesce(F.sum("sale"), F.lit(0.0)).alias("staged_sale"),
    )
    fact = published_orders.groupBy("date").agg(
        F.count(F.lit(1)).alias("fact_lines"),
        F.coalesce(F.sum("sale_dollar"), F.lit(0.0)).alias("fact_sale"),
    )
    j = staged.join(fact, staged["date"].eqNullSafe(fact["date"]), "full")
    out = j.select(
        F.coalesce(staged["date"], fact["date"]).alias("date"),
        F.coalesce("staged_lines", F.lit(0).cast("bigint")).alias("staged_lines"),
        F.coalesce("fact_lines", F.lit(0).cast("bigint")).alias("fact_lines"),
        F.coalesce("staged_sale", F.lit(0.0)).alias("staged_sale"),
        F.coalesce("fact_sale", F.lit(0.0)).alias("fact_sale"),
    )
    ok = (
        (F.col("staged_lines") == F.col("fact_lines"))
        & (F.abs(F.col("staged_sale") - F.col("fact_sale")) <= 0.005)
    )
    return out.withColumn("status", F.when(ok, "ok").otherwise("mismatch"))
