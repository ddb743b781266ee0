"""Lines reduced to the points that shape them, with a bound on the error.

Between two kept neighbours, the point furthest off the straight segment is kept
if it is further off than the tolerance, until none is. A line is simplified in one
piece where it is short. Longer ones are first split at points that have to be kept
anyway, one furthest point per part and pass, until every part fits a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.operators.quality import tasks_for

TOLERANCE_M = 10.0
MOST_POINTS = 100_000  # of a part that one task simplifies at once
EARTH_RADIUS_M = 6_371_000.0

_POINT = ["updated_at", "seq", "latitude", "longitude"]


def metres_off(point: Column, a: Column, b: Column) -> Column:
    """Distance of a point from the segment between a and b, in the plane around a."""
    flat = lambda p: (
        (F.radians(p["longitude"]) - F.radians(a["longitude"])) * F.cos(F.radians(a["latitude"])) * EARTH_RADIUS_M,
        (F.radians(p["latitude"]) - F.radians(a["latitude"])) * EARTH_RADIUS_M,
    )
    (x, y), (bx, by) = flat(point), flat(b)
    length = bx * bx + by * by
    share = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (x * bx + y * by) / length))).otherwise(0.0)
    return F.sqrt(F.pow(x - share * bx, 2) + F.pow(y - share * by, 2))


def shaping_points(latitude: np.ndarray, longitude: np.ndarray, tolerance: float = TOLERANCE_M) -> np.ndarray:
    """Which points of one line in order (degrees) are kept."""
    phi, lam = np.radians(latitude), np.radians(longitude)
    keep = np.zeros(phi.size, dtype=bool)
    keep[[0, -1]] = True
    parts = [(0, phi.size - 1)]
    while parts:
        first, last = parts.pop()
        if last - first < 2:
            continue
        x = (lam[first + 1 : last + 1] - lam[first]) * np.cos(phi[first]) * EARTH_RADIUS_M
        y = (phi[first + 1 : last + 1] - phi[first]) * EARTH_RADIUS_M
        bx, by = x[-1], y[-1]
        length = bx * bx + by * by
        share = np.clip((x * bx + y * by) / length, 0.0, 1.0) if length > 0 else 0.0
        off = np.sqrt((x - share * bx) ** 2 + (y - share * by) ** 2)[:-1]
        furthest = int(off.argmax())
        if off[furthest] > tolerance:
            middle = first + 1 + furthest
            keep[middle] = True
            parts += [(first, middle), (middle, last)]
    return keep


def _stretches(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal keys, also across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            change[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            change[0] |= bool(held) and held[-1][key][-1] != batch[key][0]
        edges = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if change[start] and held:
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _split_long(points: DataFrame, line: list[str], tolerance: float, most: int, folder: str, tasks: int) -> DataFrame:
    """The points with ``part``, none of which has more than ``most`` points; ends are in both parts that they join."""
    spark, key, done, step = points.sparkSession, [*line, "part"], [], 0
    parts = points.select(*line, F.lit("").alias("part"), F.struct(*_POINT).alias("point"))
    while True:
        parts.groupBy(*key).count().where(F.col("count") > most).select(*key).write.parquet(f"{folder}/long-{step}")
        # One row for every ``most`` points at most.
        long = F.broadcast(spark.read.parquet(f"{folder}/long-{step}"))
        if long.isEmpty():
            break
        done.append(parts.join(long, key, "left_anti"))
        # Points of long parts are dealt out one by one, as they are sorted to find the first, last and furthest.
        dealt, point = parts.join(long, key, "left_semi").repartition(tasks, "point.seq"), F.col("point")
        dealt.groupBy(*key).agg(F.min("point").alias("a"), F.max("point").alias("b")).write.parquet(f"{folder}/ends-{step}")
        held = dealt.join(F.broadcast(spark.read.parquet(f"{folder}/ends-{step}")), key)
        # Of points equally far off, the first counts.
        order = F.struct(metres_off(point, F.col("a"), F.col("b")), -F.unix_micros("point.updated_at"), -F.col("point.seq"))
        far = held.groupBy(*key).agg(F.max_by("point", order).alias("far"), F.max(order)["col1"].alias("off"))
        left, right = F.concat("part", F.lit("0")), F.concat("part", F.lit("1"))
        sides = F.when(point < F.col("far"), F.array(left)).when(point > F.col("far"), F.array(right)).otherwise(F.array(left, right))
        only_ends = F.when((point == F.col("a")) | (point == F.col("b")), F.array(left))
        split = held.join(F.broadcast(far), key).select(*line, F.explode(F.when(F.col("off") > tolerance, sides).otherwise(only_ends)).alias("part"), "point")
        split.write.parquet(f"{folder}/parts-{step}")
        parts, step = spark.read.parquet(f"{folder}/parts-{step}"), step + 1
    for rows in done:
        parts = parts.unionByName(rows)
    return parts


def simplified_lines(points: DataFrame, line: list[str], folder: str, tolerance: float = TOLERANCE_M, most: int = MOST_POINTS) -> DataFrame:
    """The kept points of every line: ``line``, seq, updated_at, latitude and longitude.

    ``points`` are unique by seq and have no nulls; they are ordered by updated_at, then seq. Intermediate tables go to
    ``folder``.
    """
    points.select(*line, *_POINT).write.parquet(f"{folder}/points")
    points = points.sparkSession.read.parquet(f"{folder}/points")
    key, tasks = [*line, "part"], tasks_for(points)
    parts = _split_long(points, line, tolerance, most, folder, tasks).select(*key, "point.*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _stretches(batches, key):
            keep = shaping_points(rows["latitude"].to_numpy(), rows["longitude"].to_numpy(), tolerance)
            yield from rows.filter(pa.array(keep)).combine_chunks().to_batches()

    ordered = parts.repartition(tasks, *key).sortWithinPartitions(*key, "updated_at", "seq")
    kept = ordered.mapInArrow(run, ordered.schema)
    # Where a line was split, the point is in both parts.
    return kept.select(*line, "seq", "updated_at", "latitude", "longitude").repartition(tasks, "seq").distinct()
