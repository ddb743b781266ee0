"""The message topic: Kafka through Spark's connector, or files offline.

With ``fmt="kafka"`` the topic is a Kafka topic and ``target`` its name;
``options`` carry ``kafka.bootstrap.servers`` and friends. With a file format
(``parquet`` or ``json``) the topic is a folder that holds the same columns a
Kafka source returns, which is how captured logs are replayed offline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.schemas import FEED_MESSAGES

FILE_FORMATS = ("parquet", "json")


def read_messages(spark: SparkSession, source: str, fmt: str = "kafka", **options: str) -> DataFrame:
    """Batch read of a topic, with the Kafka source's columns."""
    if fmt in FILE_FORMATS:
        return spark.read.schema(FEED_MESSAGES).options(**options).format(fmt).load(source)
    return spark.read.format(fmt).option("subscribe", source).options(**options).load()


def stream_messages(spark: SparkSession, source: str, fmt: str = "kafka", **options: str) -> DataFrame:
    """Streaming read of a topic. Kafka starts from the latest offsets unless told otherwise."""
    if fmt in FILE_FORMATS:
        return spark.readStream.schema(FEED_MESSAGES).options(**options).format(fmt).load(source)
    return spark.readStream.format(fmt).option("subscribe", source).options(**options).load()


def to_records(messages: DataFrame, key: str = "key", value: str = "value", headers: Sequence[str] = ()) -> DataFrame:
    """Messages as Kafka sink rows: binary ``key`` and ``value``, other columns kept."""
    return messages.select(
        F.col(key).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"), *headers
    )


def write_messages(
    messages: DataFrame,
    target: str,
    fmt: str = "kafka",
    headers: Sequence[str] = (),
    **options: str,
) -> None:
    """Publish ``key``/``value`` rows to one topic.

    The Kafka sink sends ``headers`` columns as record headers; a file topic
    keeps them as columns and is replaced as a whole, so a rerun publishes
    each message once.
    """
    records = to_records(messages, headers=headers)
    if fmt in FILE_FORMATS:
        records.write.mode("overwrite").options(**options).format(fmt).save(target)
        return
    if headers:
        hdr = F.array(*[F.struct(F.lit(h).alias("key"), F.col(h).cast("string").cast("binary").alias("value")) for h in headers])
        records = records.select("key", "value", hdr.alias("headers"))
    records.write.format(fmt).option("topic", target).options(**options).save()
