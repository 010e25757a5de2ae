"""From raw documents to a tokenized training mix.

Each stage works on what the stage before it kept, written as Parquet and read again.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import jobs, line_dedup, mixing, pieces, simhash
from starmart.sources.sinks import state_root
from starmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below the cut, by a lexicon learnt from the labelled ones."""
    scored = jobs.toxicity_scored(docs, read_table(spark, tables_dir, "labels"), "_toxicity")
    return scored.filter(scored["_toxicity"] < jobs.TOXIC).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that two or more sites share; each such line stays in one document."""
    return line_dedup.remove_shared_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids and the text that these decode to."""
    return pieces.encode_documents(docs, jobs.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the stages' tables lie in a new folder of the shared state folder."""
    folder = f"{state_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
