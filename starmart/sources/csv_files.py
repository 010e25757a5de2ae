"""Reading delivered CSV files from a file system or object store.

Each file is read whole, as one row with its name and text, and then split into records by
``starmart.sources.csv_bodies``. So files on storage and files kept in a table give the same
records, and a record that is cut off inside a quoted field is reported and not read.

Line breaks inside quoted fields make it impossible to read a CSV file from its middle, so one
file is one task's work: parallelism comes from the number of files. A file must be smaller than
2 GB, the most that a row can hold; a larger extract has to be delivered in several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.csv_bodies import csv_scan


def read_deliveries(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_name``, ``revision`` (1 for names that end in ``_r1.csv``, else 0) and ``body`` of each CSV file."""
    whole = spark.read.text(paths, wholetext=True, pathGlobFilter="*.csv")
    named = whole.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
    return named.select("file_name", F.col("file_name").endswith("_r1.csv").cast("int").alias("revision"), "body")


def read_sales_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed sale records of the CSV files at ``paths`` (unreadable values become NULL)."""
    return csv_scan(read_deliveries(spark, paths))
