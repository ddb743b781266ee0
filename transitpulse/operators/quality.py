"""Checks of position fixes that would falsify maps and distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.geo import haversine_km
from transitpulse.operators.activity import observations
from transitpulse.operators.sequence import consecutive_pairs
from transitpulse.operators.trips import SEGMENT, SEGMENT_SECONDS, time_segment

# Faster than any vehicle of the feed can move.
TOP_SPEED_KMH = 200

# Of a history, at most about so many are sorted or compared by one task.
TASK_ROWS = 100_000


def _fix_fault():
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        F.when(lat.isNull() | lon.isNull(), "no_fix")
        .when(~(lat.between(-90, 90) & lon.between(-180, 180)), "out_of_range")
        .when((lat == 0) & (lon == 0), "zero_fix")
    )


def tasks_for(log: DataFrame) -> int:
    """How many tasks share the rows, so that a longer history takes more tasks, not more memory in each."""
    return max(log.count() // TASK_ROWS + 1, log.sparkSession.sparkContext.defaultParallelism)


def _jumps(log: DataFrame, seconds: int, tasks: int) -> DataFrame:
    """``seq`` of fixes that their vehicle could neither have reached nor left in time."""
    fixes = log.where((F.col("event") != "remove") & F.col("id").isNotNull() & F.col("updated_at").isNotNull())
    fixes = fixes.where(_fix_fault().isNull()).select("id", "seq", "updated_at", "latitude", "longitude")
    fixes = fixes.withColumn(SEGMENT, time_segment("updated_at", seconds)).repartition(tasks, "id", SEGMENT)
    pairs = consecutive_pairs(fixes, ["id"], SEGMENT, ["updated_at", "seq"], ["latitude", "longitude"], copies=True)
    km = haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")
    taken = (F.unix_micros("updated_at") - F.unix_micros("prev_updated_at")) / F.lit(1_000_000.0)
    fast = pairs.where(km * 3600 / F.greatest(taken, F.lit(1.0)) > TOP_SPEED_KMH)
    # A fast leg counts for both of its ends; a jump has one on either side.
    ends = fast.select(F.explode(F.array("seq", "prev_seq")).alias("seq"))
    return ends.repartition(tasks, "seq").groupBy("seq").count().where("count = 2").select("seq", F.lit("jump").alias("_jump"))


def check_fixes(log: DataFrame, seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Every observation once, with the first ``reason`` against its fix, or null.

    ``no_fix``: a coordinate is missing; ``out_of_range``: not on the globe;
    ``zero_fix``: both are 0; ``jump``: the vehicle would have moved faster than
    :data:`TOP_SPEED_KMH` both from the fix before and to the one after, among
    its fixes without another fault.
    """
    tasks = tasks_for(log)
    # Dealt out first: copies of a row meet in one task, and no task compares all rows that it reads.
    checked = observations(log.repartition(tasks, "seq")).join(_jumps(log, seconds, tasks), "seq", "left")
    return checked.withColumn("reason", F.coalesce(_fix_fault(), F.col("_jump"))).drop("_jump")


def clean_fixes(log: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every observation, each once, that has no fault."""
    needed = ["event", "id", "latitude", "longitude", "seq", "updated_at"]
    checked = check_fixes(log.select(*dict.fromkeys([*needed, *columns])))
    return checked.where(F.col("reason").isNull()).select(*columns)
