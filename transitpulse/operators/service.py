"""The daily service report of every route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.geo import utc_date
from transitpulse.operators import trips

_ROUTE_DAY = ["route", "service_date"]


def route_service_report(checked: DataFrame, bunchings: DataFrame, seconds: int = trips.SEGMENT_SECONDS) -> DataFrame:
    """Observations, bad fixes, vehicles, trips, distance driven and bunchings per route and UTC day.

    ``checked`` holds observations with the ``reason`` against their fix, ``bunchings`` the episodes of bunched vehicles.
    """
    rows = trips.with_service_date(checked.where(F.col("route").isNotNull() & F.col("updated_at").isNotNull()))
    counts = rows.groupBy(*_ROUTE_DAY).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("reason").alias("bad_fixes"),
        F.count_distinct("id").alias("vehicles"),
        F.count_distinct("trip").alias("trips"),
    )
    ride = [*_ROUTE_DAY, "trip", "id"]
    points = rows.where("reason is null and id is not null and trip is not null").select(*ride, "updated_at", "seq", "latitude", "longitude")
    points = points.withColumn(trips.SEGMENT, trips.time_segment("updated_at", seconds)).repartition(*ride, trips.SEGMENT)
    driven = trips.legs(points, ride, ["updated_at", "seq"]).groupBy(*_ROUTE_DAY).agg(F.sum("leg_hundredths").alias("_driven"))
    bunched = bunchings.groupBy("route", utc_date("start_minute").alias("service_date")).agg(F.count(F.lit(1)).alias("bunchings"))
    report = counts.join(driven, _ROUTE_DAY, "left").join(bunched, _ROUTE_DAY, "left")
    return report.select(
        *counts.columns, (F.coalesce("_driven", F.lit(0)) / 100).alias("distance_km"), F.coalesce("bunchings", F.lit(0)).alias("bunchings")
    )
