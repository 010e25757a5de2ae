"""Training-data jobs: each reads tables from a folder and returns the full result."""

from __future__ import annotations

import hashlib
import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm import (
    byte_pairs,
    line_dedup,
    mixing,
    neighbours,
    phrases,
    pieces,
    quality,
    simhash,
    toxicity,
    vector_dedup,
    warc,
)
from starmart.sources.sinks import state_root
from starmart.sources.tables import read_table

#: Documents that score this much are toxic, or good.
TOXIC = 0.7
GOOD = 0.3


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's length in tokens, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = pieces.encode_documents(docs, piece_model())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_pair_ranks() -> str:
    """The rank file for many languages in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@F.arrow_udf(T.StringType())
def ids_digest(lists: pa.Array) -> pa.Array:
    """SHA-256 of token ids as little-endian 32-bit numbers."""
    return pa.array([hashlib.sha256(ids.values.to_numpy().astype("<u4").tobytes()).hexdigest() for ids in lists])


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's length in byte-level tokens, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_pairs.encode_documents(docs, byte_pair_ranks())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it belongs to."""
    docs = read_table(spark, tables_dir, "documents")
    return simhash.near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def toxicity_scored(docs: DataFrame, labels: DataFrame, name: str = "score") -> DataFrame:
    """``docs`` with their toxicity, by a lexicon that two thirds of the labels teach."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    lexicon = toxicity.learn(docs, labels.filter(~held_out))
    return docs.withColumn(name, toxicity.score(F.col("text"), lexicon))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; the labels of held-out documents were not learnt from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity_scored(docs, read_table(spark, tables_dir, "labels"))
    return scored.select(
        "doc_id",
        (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )


def shared_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that two or more sites share."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_shared_lines(docs).select("doc_id", "removed_lines", "text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 1, 2 and 3 in turn takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    rows = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(rows, F.col("vec_id") % 50 == 0)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates and the group it belongs to."""
    return vector_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality; the labels of held-out documents have no vote."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    voters = quality.learn(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), voters).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from web archives that are written, made seekable and indexed first.

    The archives lie in a new folder of the shared state folder.
    """
    folder = f"{state_root(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, tables_dir, "pages"), f"{folder}/streams")
    pages = warc.read_pages(warc.normalise(spark, f"{folder}/streams", folder))
    return pages.select(
        warc.page_of(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_of(F.col("refers_to")).alias("refers_to"),
    )


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two thousand phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
