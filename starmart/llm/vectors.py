"""Vectors as rows of a DataFrame and as blocks of numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_direction(vec_id: str, vector: str) -> Column:
    """Whether a row has an id and a vector that is finite and not zero; never NULL."""
    numbers = F.col(vector).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vec_id).isNotNull() & finite & F.exists(numbers, lambda x: x != 0), F.lit(False))


def usable(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that have an id and a direction.

    Vectors that are NULL, empty or zero or hold NULL, NaN or infinite components are left out.
    """
    return rows.filter(has_direction(vec_id, vector)).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")
    )


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of a list column as unit vectors; short ones are filled up with zeros."""
    lengths = np.diff(np.asarray(vectors.offsets))
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths == lengths[0]).all():
        rows = values.reshape(len(lengths), lengths[0]).astype(np.float64)
    else:
        rows = np.zeros((len(lengths), lengths.max(initial=0)))
        rows[np.arange(rows.shape[1]) < lengths[:, None]] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_width(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def pack(rows: np.ndarray) -> bytes:
    return rows.astype(np.float64).tobytes()


def unpack(block: bytes, width: int) -> np.ndarray:
    return np.frombuffer(block, dtype=np.float64).reshape(-1, width)


def _merged(column: pa.Array, starts: np.ndarray) -> pa.Array:
    """Neighbouring lists, or strings of bytes, as one; a new one begins at each of ``starts``."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1]
    kept = pa.array(np.append(offsets[starts], offsets[-1]), pa.int32())
    if pa.types.is_list(column.type):
        return pa.ListArray.from_arrays(kept, column.values)
    return pa.Array.from_buffers(column.type, len(starts), [None, kept.buffers()[1], column.buffers()[2]])


def full_blocks(pieces: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Pieces of equal ``keys`` put together to blocks of up to ``size`` vectors.

    Each piece has ``ids`` and other columns that can be joined end to end. The more keys there are,
    the smaller are the pieces that one task can make; blocks stay full however many rows there are.
    Spark deals the pieces by key and divides a crowded key among tasks.
    """

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            new = np.zeros(len(batch), dtype=bool)
            for key in keys:
                values = batch[key].to_numpy(zero_copy_only=False)
                new[1:] |= values[1:] != values[:-1]
            starts, held = [0], 0
            for at, (first, length) in enumerate(zip(new.tolist(), batch["ids"].value_lengths().to_pylist())):
                if first or held and held + length > size:
                    starts.append(at)
                    held = 0
                held += length
            starts = np.array(starts)
            columns = [batch[c].take(pa.array(starts)) if c in keys else _merged(batch[c], starts) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = pieces.columns
    return pieces.hint("rebalance", *keys).sortWithinPartitions(*keys).mapInArrow(put_together, pieces.schema)
