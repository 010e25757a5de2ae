"""Removal of lines that sites share, such as licence notes, menus and syndicated passages.

A sketch of the sites is kept for each distinct line; sketches merge where lines meet, so a
line on millions of pages takes no more room than any other. Only lines whose estimate is
near the threshold are counted exactly. A line on ``SITES`` sites or more stays in the
document with the smallest id that has it, and goes from all others. This holds for lines of
any length and script. A line that only one site repeats is that site's own and stays.

Lines are told apart by two 64-bit hashes, so that no two lines of different sites pass for
one that both have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import unused
from starmart.sources.sinks import ensure_checkpoint_dir

SITES = 2
#: Estimates within this share of the threshold, and one site besides, are checked exactly.
DOUBT = 0.1
SKETCH_BITS = 10


def _lines(docs: DataFrame, doc_id: str, text: str, site: str) -> DataFrame:
    """All lines but empty ones: ``line`` (hashes), ``site``, ``doc``, ``content`` (the text's hash), ``at``."""
    line = F.btrim("raw", F.lit(" \t\r"))
    return (
        docs.select(
            F.col(doc_id).alias("doc"),
            F.coalesce(F.concat(F.lit("+"), F.col(site).cast("string")), F.lit("-")).alias("site"),
            F.xxhash64(text).alias("content"),
            F.posexplode(F.split(text, "\n")).alias("at", "raw"),
        )
        .filter(line != "")
        .select("doc", "site", "content", "at", F.struct(F.xxhash64(line), F.xxhash64(F.lit(1), line)).alias("line"))
    )


def shared_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source", sites: int = SITES
) -> DataFrame:
    """Where documents repeat a shared line that an earlier document keeps: ``doc``, ``content``, ``at``."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _lines(docs, doc_id, text, site)
    doubt = 1 + DOUBT * sites
    spread = (
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("spread"),
            F.min("doc").alias("first"),
            F.count(F.lit(1)).alias("times"),
        )
        # most lines occur once, and there is nothing to remove of them
        .filter((F.col("spread") >= sites - doubt) & (F.col("times") > 1))
        .drop("times")
        .checkpoint()
    )
    found = lines.join(spread, "line").checkpoint()
    near = found.filter(F.col("spread") <= sites + doubt).select("line", "site").distinct()
    exact = near.groupBy("line").agg(F.count(F.lit(1)).alias("sites")).filter(F.col("sites") >= sites)
    certain = spread.filter(F.col("spread") > sites + doubt).select("line")
    shared = exact.select("line").union(certain).checkpoint()
    return found.filter(F.col("doc") != F.col("first")).join(shared, "line").select("doc", "content", "at")


def remove_shared_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source", sites: int = SITES
) -> DataFrame:
    """``docs`` without the lines that ``shared_lines`` finds; every row and column stays.

    The count of removed lines is added as ``removed_lines`` (a column of that name is
    replaced). A NULL text stays NULL; a text that loses all its lines becomes empty. A NULL
    site is a site of its own. Rows without an id keep their lines. Repeated rows lose the same lines.
    """
    repeats = shared_lines(docs, doc_id, text, site, sites)
    doc, content, at = (unused(docs, name) for name in ("_doc", "_content", "_drop"))
    drop = repeats.groupBy(F.col("doc").alias(doc), F.col("content").alias(content)).agg(F.collect_set("at").alias(at))
    lines = F.split(F.col(text), "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(at))
    rest = F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")
    joined = docs.join(drop, (docs[doc_id] == drop[doc]) & (F.xxhash64(docs[text]) == drop[content]), "left")
    return joined.withColumns(
        {
            text: F.when(F.col(at).isNull(), F.col(text)).otherwise(rest),
            "removed_lines": F.coalesce(F.size(at), F.lit(0)),
        }
    ).drop(doc, content, at)
