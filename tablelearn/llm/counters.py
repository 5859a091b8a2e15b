"""Counts of hashed values in a table of fixed size.

The table has the same size whatever the input, so it may be broadcast. Each
task counts its own rows, and only its table is shuffled, cut into slices that
different tasks add up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 64


def count_hashes(
    df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int,
    finish: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """How often each value of the low ``bits`` bits occurs among the hashes of ``df``.

    ``hashes`` yields arrays of unsigned 64-bit hashes of a batch of rows.
    ``finish`` turns a slice of the 2**bits counts into what is wanted of them;
    only that reaches the driver, joined in order.
    """
    size = 1 << bits
    width = size // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for values in hashes(batch):
                slots = (values & np.uint64(size - 1)).astype(np.int64)
                if len(slots) * 8 < size:
                    np.add.at(counts, slots, 1)
                else:
                    counts += np.bincount(slots, minlength=size)
        for part in range(SLICES):
            piece = counts[part * width : (part + 1) * width]
            if piece.any():
                yield pa.record_batch({"part": pa.array([part], pa.int32()), "counts": pa.array([piece.tobytes()])})

    def add(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width, dtype=np.int64)
        for frame in rows:
            for piece in frame["counts"]:
                total += np.frombuffer(piece, dtype=np.int64)
        yield pd.DataFrame({"part": [key[0]], "counts": [finish(total).tobytes()]})

    schema = "part int, counts binary"
    merged = df.mapInArrow(count, schema).groupBy("part").applyInPandas(add, schema)
    empty = finish(np.zeros(width, dtype=np.int64))
    parts = [empty] * SLICES
    for row in merged.collect():
        parts[row["part"]] = np.frombuffer(row["counts"], dtype=empty.dtype)
    return np.concatenate(parts)
