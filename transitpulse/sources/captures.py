"""Raw capture files: the server-sent-event text as the feed sent it.

Each file holds one capture, one feed line per text line. The reader numbers
lines without collecting a file anywhere: every split of a file is read in
order by its own task, the split start orders the splits, and line numbers
are a running count stitched across splits (see
:func:`transitpulse.operators.sequence.running_total`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.operators.sequence import running_total


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Capture text files as ``(capture_id, line_no, received_at, line)``.

    ``capture_id`` is the file name, ``line_no`` counts from 1 in file order,
    and ``received_at`` is the file's modification time, the best receive
    time a bare text file carries. Line breaks (``\\n``, ``\\r\\n``) are not
    part of ``line``; blank lines are kept.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("capture_id"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
        F.lit(1).cast("long").alias("_one"),
    )
    numbered = running_total(raw, ["capture_id"], "_split", ["_pos"], "_one", "line_no")
    return numbered.select("capture_id", "line_no", "received_at", "line")
