"""Jobs over captured feed lines (``sse_lines``): the producer side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse import schemas
from transitpulse.operators import decode, feed, fleet, lines
from transitpulse.session import new_run_dir
from transitpulse.sources import tables
from transitpulse.sources.messages import write_messages

FRAME_KEY = ["capture_id", "line_no"]


def capture_files_to_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw capture files landed as a new version of the line log."""
    out = new_run_dir(spark, "line_log")
    lines.cut_lines(tables.capture_files(spark, base_dir)).write.parquet(out)
    return spark.read.schema(schemas.SSE_LINES).parquet(out)


def feed_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames of every capture, each data line named by the latest event line."""
    return feed.assemble_frames(tables.sse_lines(spark, base_dir))


def feed_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running characters received per capture."""
    return feed.feed_volume(tables.sse_lines(spark, base_dir))


def capture_to_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames published as keyed JSON messages on one topic.

    The topic here is a folder of Kafka-shaped records; the frame's capture
    and line travel as headers. Returns what the topic holds.
    """
    messages = feed.encode_frames(feed.assemble_frames(tables.sse_lines(spark, base_dir)))
    topic = new_run_dir(spark, "topic")
    write_messages(messages, topic, fmt="parquet", headers=FRAME_KEY)
    published = spark.read.parquet(topic)
    return published.select(*FRAME_KEY, F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def decode_frames(frames: DataFrame) -> DataFrame:
    """Frames decoded exactly as message records, without going through a topic."""
    records = frames.select(
        *FRAME_KEY, F.col("received_at").alias("timestamp"), feed.envelope_json().cast("binary").alias("value")
    )
    return decode.decode_positions(records, FRAME_KEY)


def capture_to_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captured lines straight to flat vehicle positions."""
    return decode_frames(feed.assemble_frames(tables.sse_lines(spark, base_dir)))


def capture_fleet_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vehicles in service at the end of every capture, with their latest data."""
    frames = feed.assemble_frames(tables.sse_lines(spark, base_dir))
    return fleet.fleet_state(decode_frames(frames), frames)
