"""Text quality by the vote of the most similar labelled texts.

Texts are compared by their words, hashed to a fixed number of terms, and by how they are
written: which kinds of characters follow one another, and whether words repeat. These terms are weighted by their rarity among all documents and
brought to a few latent dimensions by a singular value decomposition of labelled texts. The
labelled texts' vectors are sent to every task, where exact cosines with all of them, block
by block, choose each document's nearest; their labels count by similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.sinks import ensure_checkpoint_dir

#: Labelled texts that vote at most; every document is scored.
SAMPLE_ROWS = 6000
DIMENSIONS = 32
VOTERS = 15
BLOCK = 512

#: Kinds of bytes: white space, line ends, digits, capitals, letters and each mark by itself.
_MARKS = rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""
_KIND = np.full(256, 4, dtype=np.int64)
_KIND[:33] = 0
_KIND[10] = 1
_KIND[48:58] = 2
_KIND[65:91] = 3
_KIND[list(_MARKS)] = np.arange(5, 5 + len(_MARKS))
_KINDS = 5 + len(_MARKS)
#: For words, capitals are small letters and marks are white space.
_PLAIN = bytes.maketrans(_MARKS, b" " * len(_MARKS))
WORD_TERMS = 512
#: Terms: two kinds in a row, a single kind, a word like the one before, a new word, and hashed words.
TERMS = _KINDS * _KINDS + _KINDS + 2 + WORD_TERMS


def terms(text: str) -> np.ndarray:
    """How often the text has each term; a run of one kind counts as one."""
    raw = text.encode()
    kinds = _KIND[np.frombuffer(raw, dtype=np.uint8)]
    if not len(kinds):
        return np.zeros(TERMS)
    runs = kinds[np.append(True, kinds[1:] != kinds[:-1])]
    words = text.split()
    repeated = sum(map(eq, words, words[1:]))
    hashes = np.fromiter(map(zlib.crc32, raw.lower().translate(_PLAIN).split()), dtype=np.int64)
    return np.concatenate(
        [
            np.bincount(runs[:-1] * _KINDS + runs[1:], minlength=_KINDS * _KINDS),
            np.bincount(runs, minlength=_KINDS),
            [repeated, len(set(words))],
            np.bincount(hashes % WORD_TERMS, minlength=WORD_TERMS),
        ]
    )


def _term_matrix(texts: pa.Array) -> np.ndarray:
    return np.stack([terms(t.as_py() or "") for t in texts])


def _normed(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Voters:
    """Labelled texts as latent vectors, with what brings other texts to the same space."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _normed(_normed(np.log1p(counts) * self.rarity) @ self.axes)

    def scores(self, texts: pa.Array) -> np.ndarray:
        usual = self.labels.mean() if len(self.labels) else 0.5
        out = [np.empty(0)]
        for at in range(0, len(texts), BLOCK):
            near = self.latent(_term_matrix(texts.slice(at, BLOCK))) @ self.vectors.T
            count = min(VOTERS, near.shape[1])
            if not count:
                out.append(np.full(len(near), usual))
                continue
            voters = np.argpartition(-near, count - 1, axis=1)[:, :count]
            weight = np.maximum(np.take_along_axis(near, voters, axis=1), 0)
            votes = (weight * self.labels[voters]).sum(axis=1)
            out.append((votes + 1e-6 * usual) / (weight.sum(axis=1) + 1e-6))
        return np.clip(np.concatenate(out), 0, 1)


def _document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that have each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(TERMS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                found[:TERMS] += terms(text.as_py() or "") > 0
                found[TERMS] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(found)], ["term", "docs"])

    sums = docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    found = np.zeros(TERMS + 1)
    for row in sums.collect():  # a row for each term, however many documents there are
        found[row.term] = row.docs
    return int(found[TERMS]), found[:TERMS]


def learn(docs: DataFrame, labels: DataFrame) -> Voters:
    """Prepare the vote from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    ``SAMPLE_ROWS`` labelled texts are used at most, drawn by a hash of their id. Rarity is
    counted over all documents. Without labelled texts every score is 0.5.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    drawn = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(SAMPLE_ROWS)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [terms(t.as_py() or "").astype(np.float32).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch["quality"]], ["terms", "quality"])

    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")
    known = sample.mapInArrow(count, "terms binary, quality double").toArrow()
    counts = np.frombuffer(b"".join(known["terms"].to_pylist()), dtype=np.float32).reshape(-1, TERMS)
    documents, having = _document_frequencies(docs)
    rarity = np.log((1 + documents) / (1 + having)) + 1
    weighted = _normed(np.log1p(counts) * rarity)
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    voters = Voters(rarity, axes[:, -DIMENSIONS:], np.empty((0, DIMENSIONS)), known["quality"].to_numpy())
    voters.vectors = voters.latent(counts)
    return voters


def score(text: Column, voters: Voters) -> Column:
    """Quality of a text column from 0 to 1. NULL and empty texts score what the labelled ones do on average."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(voters.scores(texts), type=pa.float64())

    return scores(text)
