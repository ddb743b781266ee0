"""Raw capture files to the numbered lines of their session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BREAK = r"\r\n|\r|\n"
# One character per byte, so that text functions can cut bytes that are not UTF-8.
_BYTEWISE = "ISO-8859-1"


def cut_lines(files: DataFrame) -> DataFrame:
    """Lines ``(capture_id, line_no, received_at, line)`` of files (``file_id``, ``capture_id``, ``received_at``, ``body``).

    A capture's files, in ``file_id`` order, are one run of bytes that may be cut
    anywhere. Lines end at LF, CR or CR LF and are received with the file that
    holds their last byte; one that is not UTF-8 is null. Every file is cut on its
    own. Its place in the capture follows from one small row per file, and pieces
    of a line meet in the shuffle that also removes copies of files.
    """
    text = F.decode("body", _BYTEWISE)
    files = files.where(F.length("body") > 0).select("capture_id", "file_id", "received_at", text.alias("text"))
    breaks = F.regexp_count("text", F.lit(_BREAK)).alias("breaks")
    ends = files.select("capture_id", "file_id", F.left("text", F.lit(1)).alias("first"), F.right("text", F.lit(1)).alias("last"), breaks)
    order = Window.partitionBy("capture_id").orderBy("file_id")
    # A CR whose LF is in the next file leaves the break to that file.
    split = F.coalesce((F.col("last") == "\r") & (F.lead("first").over(order) == "\n"), F.lit(False))
    places = ends.distinct().withColumn("split", split).withColumn("breaks", F.col("breaks") - F.col("split").cast("int"))
    before = F.coalesce(F.sum("breaks").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = places.select("capture_id", "file_id", "split", "breaks", before.alias("before"))

    whole = F.when(F.col("split"), F.left("text", F.length("text") - 1)).otherwise(F.col("text"))
    pieces = files.join(places, ["capture_id", "file_id"]).select(
        "capture_id", "file_id", "received_at", "breaks", "before", F.posexplode(F.split(whole, _BREAK, -1)).alias("i", "piece")
    )
    pieces = pieces.where((F.col("i") < F.col("breaks")) | (F.col("piece") != ""))  # what follows a last break may be nothing
    parts = F.array_sort(F.collect_set(F.struct("file_id", "piece")))["piece"]
    lines = pieces.groupBy("capture_id", (F.col("before") + F.col("i") + 1).alias("line_no")).agg(
        F.max_by("received_at", "file_id").alias("received_at"), F.encode(F.array_join(parts, ""), _BYTEWISE).alias("bytes")
    )
    return lines.select("capture_id", "line_no", "received_at", F.try_validate_utf8(F.col("bytes").cast("string")).alias("line"))
