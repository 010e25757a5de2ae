"""Approximate nearest neighbours by balanced posting lists.

The vectors are divided into lists around centroids of about equal load. A vector near the
border of several lists is entered in each of them. The centroids stay in memory with a
graph of their neighbours; walking it finds the lists nearest to a vector. A search reads
the lists whose centroid is not much farther from the query than the nearest one: the ratio
of the distances decides, so a query in a dense place reads few and one between lists reads many.

All candidates of the lists read are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.vectors import fit_width, full_blocks, matrix, pack, unpack, usable
from starmart.sources.sinks import ensure_checkpoint_dir

#: Vectors that the centroids are fitted on at most; every vector is entered in the lists.
SAMPLE_ROWS = 16_384
#: Vectors for which there is one list, and lists at most.
LIST = 1024
LISTS = 4096
#: A vector is entered in lists whose centroid is at most this much farther than the nearest.
ENTRY_RATIO = 1.02
ENTRIES = 4
#: A query reads lists whose centroid is at most this much farther than the nearest.
SEARCH_RATIO = 1.12
#: The nearest lists, however far the next ones are, are always read.
LEAST_LISTS = 8
GRAPH_DEGREE = 16
BLOCK = 4096
#: Distances between vectors and centroids that are held at a time.
DISTANCES = 1 << 20
#: Vectors of one list that are compared at a time.
FULL = 1024
#: Neighbours that a task keeps before it combines them.
KEPT_ROWS = 400_000
#: Centroids that a walk looks at before it may end.
WALK = 32


@dataclass
class CentroidGraph:
    """Centroids, each with links to its nearest ones; walking the links finds the lists near a vector."""

    centroids: np.ndarray
    links: np.ndarray

    def nearest(self, vector: np.ndarray, ratio: float) -> list[int]:
        """Lists whose centroid is at most ``ratio`` times as far as the nearest one found, ``LEAST_LISTS`` at least."""
        seen = {0: float(np.linalg.norm(self.centroids[0] - vector))}
        ahead, least, walked = [(seen[0], 0)], seen[0], 0
        while ahead and (walked < WALK or ahead[0][0] <= ratio * least):
            _, at = heapq.heappop(ahead)
            walked += 1
            new = [i for i in self.links[at].tolist() if i not in seen]
            for i, far in zip(new, np.linalg.norm(self.centroids[new] - vector, axis=1).tolist()):
                seen[i] = far
                least = min(least, far)
                heapq.heappush(ahead, (far, i))
        limit = max(ratio * least, sorted(seen.values())[: LEAST_LISTS][-1])
        return [i for i, far in seen.items() if far <= limit]


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 1 + (centroids**2).sum(axis=1) - 2 * rows @ centroids.T))


def _in_parts(rows: np.ndarray, lists: int, told: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``told`` of all ``rows``, taken so many at a time that their distances to all lists stay few."""
    size = max(1, DISTANCES // lists)
    return np.concatenate([told(rows[at : at + size]) for at in range(0, len(rows), size)])


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 12) -> CentroidGraph:
    """k-means on unit vectors in which a crowded cluster seems farther away, so that loads even out."""
    centroids = sample[np.linspace(0, len(sample) - 1, lists).astype(int)].copy()
    burden = np.zeros(lists)
    for _ in range(rounds):
        nearest = _in_parts(sample, lists, lambda rows: (_distances(rows, centroids) ** 2 + burden).argmin(axis=1))
        load = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(load[:, None] > 0, sums / np.maximum(load, 1)[:, None], centroids)
        burden += 0.05 * (load * lists / len(sample) - 1)
    square = (centroids**2).sum(axis=1)
    near = _in_parts(
        centroids, lists, lambda rows: (square - 2 * rows @ centroids.T).argsort(axis=1)[:, : GRAPH_DEGREE + 1].copy()
    )
    ring = (np.arange(lists)[:, None] + 1) % lists  # keeps every centroid within reach
    return CentroidGraph(centroids, np.hstack([near, ring]))


def _entered(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which lists each vector is entered in."""
    far, most = _distances(vectors, centroids), min(ENTRIES, len(centroids)) - 1
    limit = np.partition(far, most, axis=1)[:, most]
    return far <= np.minimum(limit, far.min(axis=1) * ENTRY_RATIO)[:, None]


def _placed(rows: DataFrame, graph: CentroidGraph, search: bool) -> DataFrame:
    """Blocks of the lists that each vector is entered in, or is to be searched in: ``list``, ``ids``, ``vectors``."""
    lists, width = graph.centroids.shape

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                ids, vectors = part["vec_id"].to_numpy(), fit_width(matrix(part["vector"]), width)
                chosen = np.zeros((len(ids), lists), dtype=bool)
                if search:
                    for i, vector in enumerate(vectors):
                        chosen[i, graph.nearest(vector, SEARCH_RATIO)] = True
                else:
                    chosen = _in_parts(vectors, lists, lambda part: _entered(part, graph.centroids))
                used = np.flatnonzero(chosen.any(axis=0))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used, pa.int32()),
                        pa.array([ids[chosen[:, i]] for i in used], pa.list_(pa.int64())),
                        pa.array([pack(vectors[chosen[:, i]]) for i in used], pa.binary()),
                    ],
                    names=["list", "ids", "vectors"],
                )

    return full_blocks(rows.mapInArrow(place, "list int, ids array<long>, vectors binary"), ["list"], FULL)


def _nearest_found(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of each query among ``(query, id, score)`` arrays, ties to the smaller id; an id counts once."""
    asked, ids, score = map(np.concatenate, zip(*found))
    order = np.lexsort((ids, asked))
    asked, ids, score = asked[order], ids[order], score[order]
    new = np.ones(len(asked), dtype=bool)
    new[1:] = (asked[1:] != asked[:-1]) | (ids[1:] != ids[:-1])
    asked, ids, score = asked[new], ids[new], score[new]
    order = np.lexsort((ids, -score, asked))
    asked, ids, score = asked[order], ids[order], score[order]
    first = np.arange(len(asked)) - np.searchsorted(asked, asked) < k
    return asked[first], ids[first], score[first]


def _best(pairs: DataFrame, width: int, k: int) -> DataFrame:
    """The ``k`` nearest of each query in a task's pairs of blocks: ``query_id``, ``vec_id``, ``score``.

    A task combines what its pairs find, so what is shuffled grows with the queries and not with
    the lists they read. Queries that are too many to be kept are passed on in parts.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            asked, ids = np.array(row["asked"]), np.array(row["ids"])
            queries, vectors = unpack(row["queries"], width), unpack(row["vectors"], width)
            near = queries @ vectors.T
            near[asked[:, None] == ids] = -np.inf
            limit = np.partition(near, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
            i, j = np.nonzero((near >= limit[:, None] - 1e-9) & (near > -np.inf))
            # summed in one way for every pair, so that equal vectors score alike
            found.append((asked[i], ids[j], np.einsum("ij,ij->i", queries[i], vectors[j])))
            rows += len(i)
            if rows > KEPT_ROWS:
                found = [_nearest_found(found, k)]
                rows = len(found[0][0])
                if rows > KEPT_ROWS // 2:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found[0])), names)
                    found, rows = [], 0
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _nearest_found(found, k))), names)

    names = ["query_id", "vec_id", "score"]
    return pairs.mapInArrow(compare, "query_id long, vec_id long, score double")


def nearest_neighbours(
    rows: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of largest cosine for each row that ``is_query`` (on ``vec_id``) selects, itself excepted.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact cosine; ties go to the
    smaller id. With fewer candidates all are returned. Vectors without a direction take no part;
    shorter ones count as filled up with zeros.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    found = usable(rows, vec_id, vector).distinct().checkpoint()
    # of equal vectors only the smallest ids can be among the nearest
    copies = Window.partitionBy("vector").orderBy("vec_id")
    entered = found.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy").checkpoint()
    count, width = entered.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not count:
        return found.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        )
    sample = entered.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    vectors = fit_width(matrix(sample["vector"].combine_chunks()), width)
    graph = fit_centroids(vectors, min(LISTS, math.ceil(count / LIST), len(vectors)))
    tasks = math.ceil(count / BLOCK)
    postings = _placed(entered.repartition(tasks), graph, search=False)
    queries = _placed(found.filter(is_query).repartition(tasks), graph, search=True)
    pairs = queries.select("list", F.col("ids").alias("asked"), F.col("vectors").alias("queries")).join(postings, "list")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _best(pairs, width, k)
        .distinct()
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
