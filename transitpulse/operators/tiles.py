"""Map tiles: positions and vehicles per tile of a web map, at every zoom level."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEEPEST = 18  # a tile is about 150 m wide there
_BELOW_ONE = math.nextafter(1.0, 0.0)


def _tile(share: Column, zoom: int) -> Column:
    """Number of the tile at some share of the map's width; the outermost tiles take what lies beyond."""
    return F.floor(F.greatest(F.lit(0.0), F.least(share, F.lit(_BELOW_ONE))) * (1 << zoom))


def map_tiles(fixes: DataFrame, deepest: int = DEEPEST) -> DataFrame:
    """Per zoom level and tile with a fix: ``positions`` and distinct ``vehicles`` (null ids aside).

    A tile splits into four at the next level, so its number is that of any of
    them without the last bit. Fixes are therefore counted once, per vehicle and
    tile of the deepest level, and only these counts are rolled up. A vehicle that
    sends a third of all rows from one place is one row by then.
    """
    phi = F.radians("latitude")
    # The logarithm has no value at the south pole, which lies beyond the southern edge.
    north = F.coalesce(F.ln(F.tan(phi) + 1 / F.cos(phi)), F.lit(float("-inf")))
    x, y = _tile((F.col("longitude") + 180) / 360, deepest), _tile((1 - north / math.pi) / 2, deepest)
    counted = fixes.groupBy(x.alias("_x"), y.alias("_y"), "id").agg(F.count(F.lit(1)).alias("positions"))
    levels = counted.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    up = F.pow(F.lit(2.0), F.lit(deepest) - F.col("zoom"))
    tile = ["zoom", "x", "y"]
    levels = levels.select("zoom", *[F.floor(F.col(f"_{c}") / up).alias(c) for c in "xy"], "id", "positions")
    per_vehicle = levels.groupBy(*tile, "id").agg(F.sum("positions").alias("positions"))
    return per_vehicle.groupBy(*tile).agg(F.sum("positions").alias("positions"), F.count("id").alias("vehicles"))
