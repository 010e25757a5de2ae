"""Mixing sources to target weights, measured in words.

Each source's budget is its share of all words. Its documents are put in random order by a
hash of their id; running totals of their words tell where the budget ends. The order is
cut into equal ranges of the hash, so that a source with a third of all documents is
sorted by many tasks: totals of the ranges give each range its start. A budget beyond the
source's size takes it whole, once or twice, before the cut.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.relational import sized_broadcast
from starmart.sources.sinks import ensure_checkpoint_dir

#: A source is taken this often at most.
EPOCHS = 3
#: Ranges of the random order that are sorted and summed on their own.
RANGES = 1024


def words(text: Column) -> Column:
    """Number of words, separated by ASCII white space; 0 for NULL."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.as_py().encode().split()) for t in texts], type=pa.int64())

    return count(F.coalesce(text, F.lit("")))


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code point order with NULL last, the weights in turn.

    ``sizes`` has one row per source, so one task can number them.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))


def targets(weighted: DataFrame, epochs: int = EPOCHS) -> DataFrame:
    """Add ``target``: the source's share of all words by weight, ``epochs`` times its size at most.

    ``weighted`` has ``source``, ``source_size`` and ``weight``. What a limited source cannot take
    is shared by the others by weight, again and again until no target is above its limit. Each
    pass limits one more source at least, and reads one row per source.
    """
    limit = epochs * F.col("source_size")
    share = 0.0
    while True:
        full = F.col("weight") * share >= limit
        rest = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        higher = ((rest[0] or 0) - (rest[1] or 0)) / rest[2] if rest[2] else share
        if higher <= share:
            return weighted.withColumn("target", F.least(F.col("weight") * share, limit).cast("double"))
        share = higher


def _measured(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    """``_doc`` (the whole row), ``_source`` (never NULL), ``_size`` in words and ``_draw``, a random place from 0 to 2**63."""
    return docs.select(
        F.struct(*docs.columns).alias("_doc"),
        F.coalesce(F.concat(F.lit("+"), F.col(source).cast("string")), F.lit("-")).alias("_source"),
        words(F.col(text)).alias("_size"),
        F.shiftrightunsigned(F.xxhash64(doc_id, text), 1).alias("_draw"),
    )


def _cuts(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """One row per source: how often it is taken whole, and the place and the words at which the rest ends."""
    spread = F.shiftright("_draw", 53).alias("_range")  # 2**63 places in RANGES ranges
    ranged = rows.select("_source", "_size", "_draw", spread)
    by_source = Window.partitionBy("_source").orderBy("_range")
    starts = (
        ranged.groupBy("_source", "_range")
        .agg(F.sum("_size").alias("_words"))
        .withColumn("_start", F.sum("_words").over(by_source) - F.col("_words"))
        .join(budgets, "_source")
        .filter((F.col("_start") < F.col("_rest")) & (F.col("_rest") <= F.col("_start") + F.col("_words")))
    )
    # one range of each source is left to sort: the one in which its budget ends
    within = Window.partitionBy("_source").orderBy("_draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        ranged.join(starts.select("_source", "_range", "_start", "_rest"), ["_source", "_range"])
        .withColumn("_before", F.col("_start") + F.sum("_size").over(within) - F.col("_size"))
        .filter((F.col("_before") < F.col("_rest")) & (F.col("_rest") <= F.col("_before") + F.col("_size")))
        .select("_source", F.col("_draw").alias("_cut"), (F.col("_rest") - F.col("_before")).alias("_part"))
    )
    return budgets.join(ends, "_source", "left")


def mix(
    docs: DataFrame,
    weigh: Callable[[DataFrame], DataFrame] = cyclic_weights,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    epochs: int = EPOCHS,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, all in words; such columns are replaced.

    ``weigh`` adds ``weight`` to a table of ``source`` and ``source_size``. ``taken`` is what the
    mix takes of a document, repeats counted: each source's sum is its target, rounded. Of the
    document at the cut only the words up to the budget count. NULL texts have no words, and
    rows with a NULL source are a source. Rows that repeat both id and text share their place in
    the order, so at the cut each of them counts the same part.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _measured(docs, doc_id, text, source)
    narrow = rows.select("_source", F.col("_doc")[source].cast("string").alias("source"), "_size", "_draw").checkpoint()
    sizes = (
        narrow.groupBy("_source", "source")
        .agg(F.sum("_size").alias("source_size"))
        .transform(weigh)
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    budgets = targets(sizes.checkpoint(), epochs).select(
        "_source",
        F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"),
        whole.alias("_whole"),
        (F.round("target").cast("long") - whole * F.col("source_size")).alias("_rest"),
    )
    part = F.when(F.col("_draw") < F.col("_cut"), F.col("_size")).when(F.col("_draw") == F.col("_cut"), F.col("_part"))
    taken = F.col("_whole") * F.col("_size") + F.coalesce(part, F.lit(0))
    # one row for each source: sent to all tasks, so that a source with very many documents isn't gathered in one
    mixed = rows.join(sized_broadcast(_cuts(narrow, budgets)), "_source")
    added = {"size": F.col("_size"), "source_size": F.col("_source_size"), "target": F.col("_target"), "taken": taken.cast("long")}
    own = {c: F.col("_doc")[c] for c in docs.columns}
    return mixed.select(*[value.alias(name) for name, value in (own | added).items()])


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their own columns.

    Documents stay whole: the one at the cut is taken if at least half of it is within the
    budget. Documents without words are left out.
    """
    plain = docs.select(F.struct(*docs.columns).alias("row"), *[docs[options.get(k, k)].alias(k) for k in ("doc_id", "text", "source")])
    kept = {k: v for k, v in options.items() if k not in ("doc_id", "text", "source")}
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return mix(plain, **kept).select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
