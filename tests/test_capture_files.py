"""Capture text files read back line for line, across several splits per file."""

import os
import tempfile

from pyspark.sql import functions as F

from transitpulse.sources import tables
from transitpulse.sources.captures import read_capture_files


def test_round_trip_over_many_splits(spark, sf_dir):
    lines = tables.sse_lines(spark, sf_dir)
    rows = lines.orderBy("capture_id", "line_no").collect()
    folder = tempfile.mkdtemp(prefix="captures-")
    by_capture = {}
    for r in rows:
        by_capture.setdefault(r.capture_id, []).append(r.line)
    for cid, texts in by_capture.items():
        with open(os.path.join(folder, cid), "w", encoding="utf-8", newline="") as f:
            f.write("\r\n".join(texts) + "\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = read_capture_files(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > len(by_capture)
        got = {(r.capture_id, r.line_no, r.line) for r in back.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {(r.capture_id, r.line_no, r.line) for r in rows}
    assert got == want
    assert back.where(F.col("received_at").isNull()).count() == 0
