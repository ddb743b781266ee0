"""Headerless position-count CSV snapshots."""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession

from transitpulse.schemas import POSITION_COUNTS_CSV

# CSV options shared by writer and reader: no header, null as an empty
# field, and text kept exactly (the writer would otherwise trim blanks).
CSV_OPTIONS = {
    "header": "false",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_position_counts(counts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write (trip, longitude, latitude, count) as headerless CSV; the default replaces the snapshot."""
    counts.select("trip", "longitude", "latitude", "count").write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_position_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless count snapshot with its declared schema.

    A missing text was written as nothing and an empty one as two quotes, so
    both read back as they were; line breaks inside quotes belong to the text.
    """
    options = CSV_OPTIONS | {"nullValue": "\u0001", "multiLine": "true", "mode": "FAILFAST"}
    return spark.read.schema(POSITION_COUNTS_CSV).options(**options).csv(path)


def replace_position_counts(counts: DataFrame, folder: str) -> None:
    """Make ``counts`` the newest snapshot under ``folder``; earlier ones stay beside it, and their readers go on."""
    write_position_counts(counts, f"{folder}/version={time.time_ns() // 1000}")


def newest_position_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot that replaced all others under ``folder``."""
    files = spark.read.text(folder).inputFiles()
    newest = max(m[1] for f in files if (m := re.search(r"/version=(\d+)/", f)))
    return read_position_counts(spark, f"{folder}/version={newest}")
