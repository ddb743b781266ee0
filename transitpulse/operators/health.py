"""Health of the live feed: how much arrives, how much is usable, and how late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000


def _hour(ts: str = "timestamp") -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_HOUR)).alias("_hour")


def _delays(positions: DataFrame) -> DataFrame:
    """Median and 95th percentile of the delays of every hour, from counts per millisecond."""
    late = F.floor((F.unix_micros("timestamp") - F.unix_micros("updated_at")) / F.lit(1000)).alias("_ms")
    counts = positions.where(F.col("updated_at").isNotNull()).groupBy(_hour(), late).agg(F.count(F.lit(1)).alias("_n"))
    hour = Window.partitionBy("_hour")
    counts = counts.select("*", F.sum("_n").over(hour.orderBy("_ms")).alias("_upto"), F.sum("_n").over(hour).alias("_all"))
    at_least = lambda percent: F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col("_ms")))
    return counts.groupBy("_hour").agg(at_least(50).alias("median_delay_ms"), at_least(95).alias("p95_delay_ms"))


def feed_health(records: DataFrame, rejects: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per UTC hour from the first record to the last, silent hours included.

    The three inputs hold every record, every rejected record and every decoded
    position once. Removals are not counted as positions. A delay is the whole
    milliseconds from ``updated_at`` to the record's time.
    """
    seen = positions.where(F.col("event") != "remove")
    count = F.count(F.lit(1))
    span = records.agg(F.min(_hour()).alias("first"), F.max(_hour()).alias("last"))
    hours = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("_hour"))
    for part in (
        records.groupBy(_hour()).agg(count.alias("records")),
        rejects.groupBy(_hour()).agg(count.alias("rejects")),
        seen.groupBy(_hour()).agg(count.alias("positions")),
        seen.where(F.col("id").isNotNull()).select(_hour(), "id").distinct().groupBy("_hour").agg(count.alias("vehicles")),
        _delays(seen),
    ):
        hours = hours.join(part, "_hour", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "rejects", "positions", "vehicles")]
    return hours.select(F.timestamp_micros(F.col("_hour") * _HOUR).alias("hour"), *counts, "median_delay_ms", "p95_delay_ms")
