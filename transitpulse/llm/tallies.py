"""Fixed-size counters and filters over all rows of a table, gathered in parallel.

An array has ``2**bits`` buckets whatever the table's size. Tasks fill their own
array, chunks of the arrays are dealt out and combined, and only the one
resulting array reaches the driver, from where it may be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from transitpulse.llm.batches import map_texts

_CHUNK = 1 << 14
_ROWS = "chunk int, part binary"


def _rows(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    used = np.flatnonzero(total.any(axis=1)).tolist()
    parts = pa.array([total[i].tobytes() for i in used], pa.binary())
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), parts], ["chunk", "part"])


def _gather(rows: DataFrame, buckets_of, bits: int, kind: type, combine: np.ufunc) -> np.ndarray:
    shape = (-1, min(_CHUNK, 1 << bits))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, dtype=kind)
        for batch in batches:
            for buckets in buckets_of(batch):
                combine.at(total, buckets, kind(1))
        yield from _rows(total.reshape(shape))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, dtype=kind).reshape(shape)
        for batch in batches:
            for chunk, part in zip(batch["chunk"].to_pylist(), batch["part"]):
                combine(total[chunk], np.frombuffer(part.as_buffer(), dtype=kind), out=total[chunk])
        yield from _rows(total)

    result = np.zeros(1 << bits, dtype=kind).reshape(shape)
    for row in map_texts(rows, fill, _ROWS).repartition("chunk").mapInArrow(merge, _ROWS).toLocalIterator():
        combine(result[row.chunk], np.frombuffer(row.part, dtype=kind), out=result[row.chunk])
    return result.reshape(-1)


def tally(rows: DataFrame, buckets_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """Occurrences per bucket; ``buckets_of`` yields arrays of bucket numbers for a batch."""
    return _gather(rows, buckets_of, bits, np.uint64, np.add)


def seen(rows: DataFrame, buckets_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """One byte per bucket: 1 where it occurs, else 0."""
    return _gather(rows, buckets_of, bits, np.uint8, np.bitwise_or)
