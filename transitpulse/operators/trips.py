"""Trip points, legs, distances and trajectories.

A trip's distance is the sum of its legs: each point is joined to the one
before it in the trip's order and measured on the sphere. Every leg is
rounded to 0.01 km first (half to even), and legs are summed as whole
hundredths so that totals do not depend on summation order.

Ordering work is segmented (see :mod:`transitpulse.operators.sequence`), so a
trip that holds a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.geo import haversine_km, hundredths, utc_date
from transitpulse.operators.activity import RIDE
from transitpulse.operators.sequence import consecutive_pairs

# Default segment widths: time span of one ordered segment of a trip, and
# number of snapshot lines in one segment of a (file, trip) group.
SEGMENT_SECONDS = 300
SEGMENT_LINES = 100_000

SEGMENT = "_segment"


def time_segment(ts: str | Column, seconds: int = SEGMENT_SECONDS) -> Column:
    """Segment number of an instant: whole multiples of ``seconds`` since the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def count_segment(n: str | Column, size: int = SEGMENT_LINES) -> Column:
    """Segment number of a line number: blocks of ``size`` lines."""
    n = F.col(n) if isinstance(n, str) else n
    return F.floor(n / F.lit(size)).cast("long")


def located(df: DataFrame, *required: str) -> DataFrame:
    """Rows whose trip, coordinates and the ``required`` columns are all present."""
    cond = F.col("trip").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def replayed_points(
    log: DataFrame,
    group_cols: Sequence[str] = ("trip",),
    seconds: int = SEGMENT_SECONDS,
) -> DataFrame:
    """Trip points from position history, with the replayed copies of a ``seq``.

    Keeps rows other than ``remove`` with trip, coordinates and
    ``updated_at`` present. The rows are shuffled once by (group, segment), a
    partitioning that the later per-segment steps reuse.
    """
    pts = located(log.where(F.col("event") != "remove"), "updated_at").select(
        *group_cols, "seq", "updated_at", "latitude", "longitude"
    )
    return pts.withColumn(SEGMENT, time_segment("updated_at", seconds)).repartition(*group_cols, SEGMENT)


def history_points(
    log: DataFrame,
    group_cols: Sequence[str] = ("trip",),
    seconds: int = SEGMENT_SECONDS,
) -> DataFrame:
    """Trip points from position history, each observation once.

    Copies are identical rows, so they share trip and time segment and are
    dropped inside the partitioning of :func:`replayed_points`.
    """
    return replayed_points(log, group_cols, seconds).dropDuplicates([*group_cols, SEGMENT, "seq"])


def with_service_date(log: DataFrame) -> DataFrame:
    """Adds ``service_date``, the UTC calendar date of ``updated_at``."""
    return log.withColumn("service_date", utc_date("updated_at"))


def legs(
    points: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    id_col: str | None = None,
    prev_cols: Sequence[str] = (),
    copies: bool = False,
) -> DataFrame:
    """Consecutive legs within each group, with their rounded length.

    ``points`` carries ``group_cols``, ``order_cols`` (a total order within a
    group), ``latitude``, ``longitude`` and the segment column. Returns
    group columns, the later point's order columns, ``prev_<id_col>`` and
    ``prev_<c>`` for each of ``prev_cols`` (order columns of the earlier point),
    ``lat1, lon1`` (earlier point), ``lat2, lon2`` (later point), ``leg_km``
    and ``leg_hundredths``. With ``copies``, points equal in all order columns count as one.
    """
    values = ["latitude", "longitude"]
    pairs = consecutive_pairs(points, group_cols, SEGMENT, order_cols, values, copies=copies)
    km = haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")
    extra = [F.col(f"prev_{c}") for c in ([id_col] if id_col else []) + list(prev_cols)]
    return pairs.select(
        *group_cols,
        *order_cols,
        *extra,
        F.col("prev_latitude").alias("lat1"),
        F.col("prev_longitude").alias("lon1"),
        F.col("latitude").alias("lat2"),
        F.col("longitude").alias("lon2"),
        hundredths(km).alias("leg_hundredths"),
    ).withColumn("leg_km", F.col("leg_hundredths") / 100)


def total_distance(leg_rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum of rounded legs per group, in km; groups whose total is 0 give no row."""
    return (
        leg_rows.groupBy(*group_cols)
        .agg(F.sum("leg_hundredths").alias("_hundredths"))
        .where(F.col("_hundredths") != 0)
        .select(*group_cols, (F.col("_hundredths") / 100).alias("total_distance_km"))
    )


def trip_legs(log: DataFrame, seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Every leg of every trip in position history, ordered by (updated_at, seq)."""
    pts = replayed_points(log, ("trip",), seconds)
    return legs(pts, ["trip"], ["updated_at", "seq"], id_col="seq", copies=True).select(
        "trip", "seq", "prev_seq", "lat1", "lon1", "lat2", "lon2", "leg_km"
    )


def trip_distance(log: DataFrame, seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Total great-circle distance per trip from position history."""
    pts = replayed_points(log, ("trip",), seconds)
    return total_distance(legs(pts, ["trip"], ["updated_at", "seq"], copies=True), ["trip"])


def trip_distance_by_day(log: DataFrame, seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Distance per trip and service date (UTC date of ``updated_at``).

    Schedule trip ids recur every day, so a trip's legs never cross from one
    service date to the next.
    """
    pts = replayed_points(with_service_date(log), ("trip", "service_date"), seconds)
    leg = legs(pts, ["trip", "service_date"], ["updated_at", "seq"], copies=True)
    return total_distance(leg, ["trip", "service_date"])


def trajectory_segments(log: DataFrame, seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Each trip's points in order, one row per trip and time segment.

    Returns ``(trip, segment_start, points)``. No row grows with the whole
    trip, so a map layer over very long trips should read this form.
    """
    pts = history_points(log, ("trip",), seconds)
    point = F.struct("updated_at", "seq", "latitude", "longitude")
    return pts.groupBy("trip", SEGMENT).agg(F.sort_array(F.collect_list(point)).alias("points")).select(
        "trip",
        F.timestamp_micros(F.col(SEGMENT) * F.lit(seconds * 1_000_000)).alias("segment_start"),
        "points",
    )


def trip_trajectories(log: DataFrame, seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Each trip's points in (updated_at, seq) order: the data behind the map.

    Points are first gathered and sorted per time segment, in parallel; the
    per-trip step only concatenates the sorted segment lists in order. The
    result holds a whole trip in one row; :func:`trajectory_segments` is the
    bounded form.
    """
    per_segment = trajectory_segments(log, seconds).withColumnRenamed("points", "pts")
    per_trip = per_segment.groupBy("trip").agg(
        F.sort_array(F.collect_list(F.struct(F.col("segment_start").alias("s"), F.col("pts")))).alias("segs")
    )
    return per_trip.select(
        "trip",
        F.flatten(F.transform("segs", lambda s: s["pts"])).alias("points"),
    ).withColumn("n_points", F.size("points").cast("long"))


def trip_speed_profile(log: DataFrame, seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Speeds implied by the legs of each trip, vehicle and service date, for spotting bad fixes.

    Trip ids recur on many days and with several vehicles, so each combination
    is measured alone. Per one with at least one leg: ``n_legs``, ``total_distance_km`` (rounded
    legs summed), ``duration_s`` from first to last point, ``avg_speed_kmh``
    (null when the trip took no time) and ``max_leg_speed_kmh`` over legs
    with a positive time gap (null when there is none). A fix far off the
    route shows up as an impossible maximum.
    """
    pts = replayed_points(with_service_date(log).where(F.col("id").isNotNull()), RIDE, seconds)
    leg = legs(pts, RIDE, ["updated_at", "seq"], prev_cols=["updated_at"], copies=True)
    gap = (F.unix_micros("updated_at") - F.unix_micros("prev_updated_at")) / F.lit(1_000_000.0)
    leg = leg.withColumn("_gap", gap)
    speed = F.when(F.col("_gap") > 0, F.col("leg_km") * 3600 / F.col("_gap"))
    per_trip = leg.groupBy(*RIDE).agg(
        F.count(F.lit(1)).alias("n_legs"),
        F.sum("leg_hundredths").alias("_h"),
        F.sum("_gap").alias("duration_s"),
        F.max(speed).alias("max_leg_speed_kmh"),
    )
    km = F.col("_h") / 100
    return per_trip.select(
        *RIDE,
        "n_legs",
        km.alias("total_distance_km"),
        "duration_s",
        F.when(F.col("duration_s") > 0, km * 3600 / F.col("duration_s")).alias("avg_speed_kmh"),
        "max_leg_speed_kmh",
    )


# Order of decoded positions within a trip after updated_at: their place in
# the message log.
LOG_ORDER = ["partition", "offset", "pos", "topic"]


def history_distance(history: DataFrame, by_day: bool = False, seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Distance per trip (or per trip and service date) from streamed history.

    The history holds one row per decoded record position (topic,
    partition, offset, pos), so points are ordered by ``updated_at`` and then
    by their place in the log.
    """
    pts = located(history.where(F.col("event") != "remove"), "updated_at")
    groups = ["trip"]
    if by_day:
        pts, groups = with_service_date(pts), ["trip", "service_date"]
    pts = pts.select(*groups, "updated_at", *LOG_ORDER, "latitude", "longitude")
    return distance_from_points(pts, groups, ["updated_at", *LOG_ORDER], time_segment("updated_at", seconds))


def distance_from_points(
    points: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    segment: Column,
) -> DataFrame:
    """Distance per group for any point table.

    ``points`` needs ``group_cols``, ``order_cols`` (a total order inside a
    group), ``latitude`` and ``longitude``; ``segment`` must not decrease
    along the order. Null coordinates must already be removed.
    """
    pts = points.withColumn(SEGMENT, segment).repartition(*group_cols, SEGMENT)
    return total_distance(legs(pts, list(group_cols), list(order_cols)), list(group_cols))
