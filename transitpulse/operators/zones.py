"""Zones where vehicles gather or crawl, found from the density of their slow fixes.

A fix is dense if enough fixes of its day are near it. Dense fixes near each other,
directly or through others, form a zone, and fixes near a dense one belong to it.
Equal coordinates are one site from the start, so a vehicle that reports from one
spot all day costs one row. Space is cut into cubes so small that all that is in one
is near each other. Sites of a cube with enough fixes are dense without a look at
their neighbours, and all dense sites of a cube are in one zone. Only sites of thinly
filled cubes are compared one by one with what surrounds them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.geo import EARTH_RADIUS_KM, haversine_km
from transitpulse.operators.components import connected_components

SLOW = 1.0  # m/s
NEAR_KM = 0.1
DENSE = 5  # fixes near a dense one, itself included

_MARGIN = 1e-6  # relative, far above rounding errors of distances
_AXES = ("x", "y", "z")


def _cubes(side_km: float, prefix: str = "") -> dict[str, Column]:
    """Numbers of the cube that a position on the globe is in, along three axes."""
    phi, lam = F.radians("latitude"), F.radians("longitude")
    places = (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))
    return {f"{prefix}{axis}": F.floor(place * EARTH_RADIUS_KM / side_km) for axis, place in zip(_AXES, places)}


def _around(rows: DataFrame, reach: int, prefix: str = "") -> DataFrame:
    """Every row once for each cube up to ``reach`` cubes away.

    Spark takes the copies for as few as the rows, so the hint keeps it from sending all of them to every task.
    """
    for axis in _AXES:
        rows = rows.withColumn(prefix + axis, F.explode(F.array(*[F.col(prefix + axis) + i for i in range(-reach, reach + 1)])))
    return rows.hint("merge")


def _near(a: DataFrame, b: DataFrame, km: float, *keys: str) -> DataFrame:
    """Pairs of rows (structs ``a`` and ``b``) with equal keys and no more than ``km`` between them."""
    pack = lambda rows, name: rows.select(*keys, F.struct(*[c for c in rows.columns if c not in keys]).alias(name))
    apart = haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    return pack(a, "a").join(pack(b, "b"), list(keys)).where(apart <= km)


def slow_zones(fixes: DataFrame, folder: str, near_km: float = NEAR_KM, dense: int = DENSE) -> DataFrame:
    """Per zone: service_date, ``zone`` (its smallest dense seq), fixes, vehicles, and its borders.

    ``fixes`` holds seq, id, service_date, latitude and longitude; intermediate tables go to ``folder``.
    """
    spark = fixes.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        # Files are many times smaller than their rows, which are too many to send to every task.
        return spark.read.parquet(f"{folder}/{name}").hint("merge")

    place = ["service_date", "latitude", "longitude"]
    spots = stored(fixes.groupBy(*place, "id").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("seq")), "spots")
    small, wide = near_km / math.sqrt(3) * (1 - _MARGIN), near_km * (1 + _MARGIN)
    sites = spots.groupBy(*place).agg(F.sum("n").alias("n"), F.min("seq").alias("site"))
    sites = sites.withColumns({**_cubes(small, "c"), **_cubes(wide)})
    cube, block = ["service_date", *[f"c{a}" for a in _AXES]], ["service_date", *_AXES]
    filled = sites.groupBy(*cube).agg((F.sum("n") >= dense).alias("full"))
    sites = stored(sites.join(filled, cube), "sites")

    # Sites of thinly filled cubes and all that is near them.
    close = _near(_around(sites.where("not full"), 1), sites, near_km, *block)
    close = stored(close.select("a.site", F.col("b.site").alias("other"), "b.n"), "close")
    found = close.groupBy("site").agg(F.sum("n").alias("around")).where(F.col("around") >= dense)
    thick = sites.where("full").unionByName(sites.join(found.select("site"), "site", "left_semi"))
    nodes = thick.groupBy(*cube).agg(F.min("site").alias("node"))
    thick = stored(thick.join(nodes, cube), "dense")

    node_of = thick.select("site", "node")
    links = close.join(node_of, "site").select("other", F.col("node").alias("a"))
    links = links.join(node_of.withColumnRenamed("site", "other"), "other").select("a", F.col("node").alias("b"))
    # One site for each eighth of a full cube shows most links between them.
    full = thick.where("full")
    eighth = full.withColumns(_cubes(small / 2, "e")).groupBy("service_date", "node", *[f"e{a}" for a in _AXES])
    shown = eighth.agg(F.min_by(F.struct("latitude", "longitude", *_AXES), "site").alias("s")).select("service_date", "node", "s.*")
    links = links.union(_near(_around(shown, 1), shown, near_km, *block).select("a.node", "b.node")).distinct()
    links = stored(links, "links")
    zones = connected_components(links, f"{folder}/linked")

    # Full cubes within reach of each other that are still apart are compared site by site.
    cubes = full.select(*cube, "node").distinct().join(zones.withColumnRenamed("component", "zone"), "node", "left")
    cubes = cubes.withColumn("zone", F.coalesce("zone", "node"))
    apart = _around(cubes, 2, "c").alias("p").join(cubes.alias("q"), cube).where("p.zone < q.zone").select(
        F.col("p.node").alias("left"), F.col("q.node").alias("right")
    )
    own = ["node", "latitude", "longitude"]
    left = apart.join(full.select(*own), F.col("left") == F.col("node")).select("right", *own)
    more = _near(left, full.select(F.col("node").alias("right"), *own), near_km, "right").select("a.node", "b.node")
    more = stored(more.toDF("a", "b").distinct(), "more")
    if not more.isEmpty():
        zones = connected_components(links.union(more), f"{folder}/zones")

    inside = thick.join(zones, "node", "left").select("site", F.coalesce("component", "node").alias("zone"))
    inside = stored(inside, "inside")
    border = close.join(node_of, "site", "left_anti").join(inside.withColumnRenamed("site", "other"), "other").select("site", "zone")
    members = inside.union(border.distinct()).join(sites.select("site", *place), "site")
    return spots.drop("seq").join(members, place).groupBy("service_date", "zone").agg(
        F.sum("n").alias("fixes"),
        F.count_distinct("id").alias("vehicles"),
        F.min("latitude").alias("south"),
        F.max("latitude").alias("north"),
        F.min("longitude").alias("west"),
        F.max("longitude").alias("east"),
    )
