"""Arrow batches of few rows or bytes, so that what a task holds at once stays small."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ROWS = 256
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"  # executor and Python worker hold a few copies of a batch for every running task


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """All rows of the batches in order, at most ``rows`` at a time; nothing is copied."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(
    rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``rows.mapInArrow``, for rows that hold whole texts: they reach Python in batches of ``BATCH_BYTES``.

    Spark reads the limit when the result is used, so it is set for the session,
    unless the session has a limit of its own.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_CONF, None) is None:
        conf.set(BATCH_CONF, BATCH_BYTES)
    return rows.mapInArrow(run, schema)
