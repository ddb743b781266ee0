"""Vehicles active on each route in any span of hours, from hourly summaries that merge.

A summary is a sketch of the distinct vehicles of a route and hour. Merging a
sketch twice changes nothing, so late and replayed rows are simply summarised and
added, and a day, week or month is answered from the stored sketches alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.geo import utc_date

SKETCH_BITS = 15  # standard error of about half a percent; a few dozen bytes while a route has few vehicles
SPANS = ("hour", "day", "week", "month")


def summarise_hours(log: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """route, hour (its first instant) and a sketch of the vehicles seen."""
    seen = log.where((F.col("event") != "remove") & F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    hour = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / 3_600_000_000) * 3_600_000_000)
    return seen.groupBy("route", hour.alias("hour")).agg(F.hll_sketch_agg("id", bits).alias("vehicles"))


def _start(span: str) -> Column:
    if span == "hour":
        return F.col("hour")
    day = utc_date("hour")
    first = day if span == "day" else F.trunc(day, span)
    return F.timestamp_micros(F.unix_date(first).cast("long") * 86_400_000_000)


def active_vehicles(summaries: DataFrame, spans: tuple[str, ...] = SPANS) -> DataFrame:
    """About how many vehicles each route had in every hour, day, week (from Monday) and month, in UTC."""
    starts = F.array(*[F.struct(F.lit(span).alias("span"), _start(span).alias("span_start")) for span in spans])
    placed = summaries.select("route", "vehicles", F.inline(starts))
    merged = placed.groupBy("route", "span", "span_start").agg(F.hll_union_agg("vehicles").alias("vehicles"))
    return merged.withColumn("vehicles", F.hll_sketch_estimate("vehicles"))
