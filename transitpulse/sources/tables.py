"""Readers of the stored tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse import schemas
from transitpulse.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def position_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived flat position history (one row per decoded observation, with replays)."""
    return read_table(spark, base_dir, "position_log", schemas.POSITION_LOG)


def feed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message log, with the columns of a Kafka source."""
    return read_table(spark, base_dir, "feed_msgs", schemas.FEED_MESSAGES)


def capture_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw capture files with their receive times."""
    return read_table(spark, base_dir, "capture_files", schemas.CAPTURE_FILES)


def sse_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captured server-sent-event lines."""
    return read_table(spark, base_dir, "sse_lines", schemas.SSE_LINES)


def count_snapshot_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headerless count snapshots, one row per CSV line, fields as text."""
    return read_table(spark, base_dir, "count_snapshots", schemas.COUNT_SNAPSHOT_LINES)


def position_history(spark: SparkSession, path: str, first_day=None, last_day=None) -> DataFrame:
    """The day-partitioned history written by the consumer stream.

    ``first_day`` and ``last_day`` (dates or ISO text, inclusive) become
    partition filters, so folders of other days are never listed or read.
    """
    df = spark.read.schema(schemas.POSITION_HISTORY).parquet(path)
    if first_day is not None:
        df = df.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        df = df.where(F.col("day") <= F.lit(last_day).cast("date"))
    return df
