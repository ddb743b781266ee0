"""The fleet in service, from the feed's events read as a change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fleet_state(positions: DataFrame, frames: DataFrame) -> DataFrame:
    """The vehicles in service after the last line of every capture, each with its latest data.

    ``positions`` are the decoded ``frames``. A reset replaces the fleet, even
    by nothing; an update puts a vehicle in or replaces its data as a whole; a
    removal takes it out. Hence a vehicle is in service if its latest row is no
    removal and no older than the capture's last reset. Both are maxima, which
    are combined before the shuffle: no capture is replayed in one task.
    """
    latest = F.max_by(F.struct(*positions.columns), F.struct("line_no", "pos"))
    vehicles = positions.where(F.col("id").isNotNull()).groupBy("capture_id", "id").agg(latest.alias("_row")).select("_row.*")
    replaces = (F.col("event") == "reset") & F.substring("data", 1, 1).isin("[", "{")
    resets = frames.where(replaces).groupBy("capture_id").agg(F.max("line_no").alias("_reset"))
    current = F.col("_reset").isNull() | (F.col("line_no") >= F.col("_reset"))
    in_service = vehicles.where(F.col("event") != "remove").join(resets, "capture_id", "left").where(current)
    return in_service.select(*positions.columns)
