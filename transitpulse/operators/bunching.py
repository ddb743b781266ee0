"""Vehicles of one route that run bunched instead of evenly spaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.geo import EARTH_RADIUS_KM, haversine_km, hundredths

NEAR_KM = 0.5
_MINUTE = 60_000_000
_CUBE = 4  # width of a cube, as a multiple of the distance that counts as near


def _last_fixes(log: DataFrame) -> DataFrame:
    """The last fix of every vehicle on a route in every minute: route, minute, id, latitude, longitude."""
    fixes = log.where(F.col("event") != "remove").dropna(subset=["id", "route", "latitude", "longitude", "updated_at"])
    fixes = fixes.where((F.col("latitude") != 0) | (F.col("longitude") != 0))
    minute = F.floor(F.unix_micros("updated_at") / F.lit(_MINUTE)).alias("minute")
    last = F.max_by(F.struct("latitude", "longitude"), F.struct("updated_at", "seq")).alias("_fix")
    return fixes.groupBy("route", minute, "id").agg(last).select("route", "minute", "id", "_fix.latitude", "_fix.longitude")


def _cubes_in_reach(fixes: DataFrame, places: dict[str, Column], side: float, reach: float) -> DataFrame:
    """Every fix once for each cube that lies within ``reach`` of it along all axes."""
    for axis, place in places.items():
        first, last = (F.floor((place + d) / side) for d in (-reach, reach))
        fixes = fixes.withColumn(axis, F.explode(F.sequence(first, last)))
    return fixes


def route_bunching(log: DataFrame, near_km: float = NEAR_KM) -> DataFrame:
    """Episodes in which two vehicles of a route stay within ``near_km``, minute by minute.

    Space is cut into cubes some times as wide as ``near_km``. A vehicle meets
    those in its own cube and, where a border is near, those beyond it. So only
    close ones meet in the join, however many vehicles a route has, and most
    are copied into few cubes or none.
    """
    reach = near_km + 0.01  # distances are rounded to 0.01 km
    side = _CUBE * reach
    phi, lam = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
    axes = {axis: place * EARTH_RADIUS_KM for axis, place in axes.items()}
    last = _last_fixes(log)
    fixes = last.withColumns({axis: F.floor(place / side) for axis, place in axes.items()})
    around = _cubes_in_reach(last, axes, side, reach)

    a, b = fixes.alias("a"), around.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("route", "minute", *axes)]
    km = hundredths(haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude"))
    close = a.join(b, [*same, F.col("a.id") < F.col("b.id")]).select(
        "a.route", F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), "a.minute", km.alias("_km")
    )
    close = close.where(F.col("_km") <= round(near_km * 100))

    pair = ["route", "id_a", "id_b"]
    run = F.col("minute") - F.row_number().over(Window.partitionBy(*pair).orderBy("minute"))
    return close.withColumn("_run", run).groupBy(*pair, "_run").agg(
        F.timestamp_micros(F.min("minute") * _MINUTE).alias("start_minute"),
        F.timestamp_micros(F.max("minute") * _MINUTE).alias("end_minute"),
        F.count(F.lit(1)).alias("minutes"),
        (F.min("_km") / 100).alias("min_distance_km"),
    ).drop("_run")
