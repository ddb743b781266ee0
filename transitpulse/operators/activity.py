"""Activity counts: observations per position and per status in time windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.geo import utc_date
from transitpulse.operators.sequence import number_runs, running_total

# Window geometry of the live status counts: 30 s windows starting every 15 s.
STATUS_WINDOW = "30 seconds"
STATUS_SLIDE = "15 seconds"


def observations(log: DataFrame) -> DataFrame:
    """Position history rows that count as observations: not ``remove``, each ``seq`` once.

    Replays of a ``seq`` are identical rows, so a full-row ``distinct`` over
    the columns the caller kept (``seq`` among them) keeps one of each, as a
    hash aggregate.
    """
    return log.where(F.col("event") != "remove").distinct()


def position_counts(positions: DataFrame) -> DataFrame:
    """Rows per exact (trip, longitude, latitude); nulls form their own groups.

    Aggregated partially on the map side, so a position holding a large share
    of all rows costs one row per task in the shuffle.
    """
    return positions.groupBy("trip", "longitude", "latitude").agg(F.count(F.lit(1)).alias("count"))


def status_counts(
    positions: DataFrame,
    length: str = STATUS_WINDOW,
    slide: str = STATUS_SLIDE,
    time_col: str = "timestamp",
) -> DataFrame:
    """Rows per vehicle status in sliding windows over ``time_col``.

    Windows are ``[start, end)`` with starts at whole multiples of ``slide``
    since the epoch, so with the defaults each row falls in two windows. The
    status is returned as ``id``; a null status is its own group.
    """
    w = F.window(time_col, length, slide)
    return (
        positions.groupBy(F.col("current_status").alias("id"), w.alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )


def _instant(as_of):
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return F.lit(as_of)
    return F.col(as_of) if isinstance(as_of, str) else as_of


def closed_windows(counts: DataFrame, as_of=None) -> DataFrame:
    """Window counts whose window ended strictly before ``as_of`` (default: now)."""
    return counts.where(F.col("window_end") < _instant(as_of))


def latest_closed_window(counts: DataFrame, as_of=None) -> DataFrame:
    """All rows of the newest closed window that has data; empty if none closed.

    The newest end is a one-row aggregate, so broadcasting it is always safe.
    """
    closed = closed_windows(counts, as_of)
    newest = closed.agg(F.max("window_end").alias("_newest"))
    return closed.join(F.broadcast(newest), F.col("window_end") == F.col("_newest")).drop("_newest")


def latest_positions(log: DataFrame) -> DataFrame:
    """The newest located observation of every vehicle, by (updated_at, seq).

    ``max_by`` aggregates partially on the map side, so a vehicle that sends a
    large share of all rows costs one row per task in the shuffle. Replayed
    copies are identical, so whichever copy wins is the same row.
    """
    located = log.where(
        (F.col("event") != "remove")
        & F.col("id").isNotNull()
        & F.col("updated_at").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    cols = ["seq", "updated_at", "latitude", "longitude", "bearing", "speed", "current_status", "label", "route", "trip"]
    newest = F.max_by(F.struct(*cols), F.struct("updated_at", "seq"))
    return located.groupBy("id").agg(newest.alias("_p")).select("id", *[F.col(f"_p.{c}").alias(c) for c in cols])


def status_counts_before(
    positions: DataFrame,
    as_of,
    length: str = STATUS_WINDOW,
    slide: str = STATUS_SLIDE,
    time_col: str = "timestamp",
) -> DataFrame:
    """Status counts of windows closed before ``as_of``.

    Rows at or after ``as_of`` cannot be in a closed window, so they are
    filtered before windowing; the filter reaches the scan.
    """
    early = positions.where(F.col(time_col) < _instant(as_of))
    return closed_windows(status_counts(early, length, slide, time_col), as_of)


def newest_window_counts(log: DataFrame, as_of=None, length: int = 30, slide: int = 15) -> DataFrame:
    """Status counts of the newest window with data that ended strictly before ``as_of``.

    The newest observation that lies in a closed window names that window, so
    only its own rows are counted. ``length`` (a multiple of ``slide``) and
    ``slide`` are in seconds.
    """
    step, span = slide * 1_000_000, length * 1_000_000
    multiple = lambda micros: micros - F.pmod(micros, F.lit(step))
    seen = log.where(F.col("event") != "remove").select("seq", "event", "timestamp", "current_status")
    last_end = multiple(F.unix_micros(_instant(as_of)) - 1)
    newest = F.least(multiple(F.unix_micros(F.max("timestamp"))) + span, F.max(last_end))
    end = seen.where(F.col("timestamp") < F.timestamp_micros(last_end)).agg(F.timestamp_micros(newest)).scalar()
    start = F.timestamp_micros(F.unix_micros(end) - span)
    rows = observations(seen.where((F.col("timestamp") >= start) & (F.col("timestamp") < end)))
    counts = rows.groupBy(F.col("current_status").alias("id")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select("id", start.alias("window_start"), end.alias("window_end"), "count")


# Status of a vehicle standing at its stop.
STOPPED = "STOPPED_AT"

# Trip ids recur on many days and with several vehicles; these name one ride.
RIDE = ["trip", "id", "service_date"]


def _stays(log: DataFrame, group_cols: list[str], place: Column, seconds: int) -> DataFrame:
    """Runs of consecutive observations at one ``place``, cut at the borders of time segments.

    One row per run: the group, ``_segment`` and ``_run`` (its order in the
    group), ``place``, ``first_at``, ``last_at``, ``last_seq`` and ``n_obs``. A busy vehicle
    is spread over many tasks, and later steps see its few runs only.
    """
    obs = log.where((F.col("event") != "remove") & F.col("updated_at").isNotNull())
    obs = obs.withColumn("service_date", utc_date("updated_at")).dropna(subset=group_cols)
    segment = F.floor(F.unix_micros("updated_at") / F.lit(seconds * 1_000_000))
    obs = obs.select(*group_cols, segment.alias("_segment"), "seq", "updated_at", place.alias("place"))
    parts = [*group_cols, "_segment"]
    obs = number_runs(obs.repartition(*parts).distinct(), parts, ["updated_at", "seq"], "place", "_run")
    return obs.groupBy(*parts, "_run", "place").agg(
        F.min("updated_at").alias("first_at"),
        F.max("updated_at").alias("last_at"),
        F.max(F.struct("updated_at", "seq"))["seq"].alias("last_seq"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def stop_dwell_times(log: DataFrame, seconds: int = 300) -> DataFrame:
    """How long vehicles stood at stops: one row per run of observations.

    A run is a maximal sequence of a ride's consecutive observations (one trip,
    vehicle and UTC service date, in ``updated_at``, ``seq`` order, every status
    counted) that are all ``STOPPED_AT`` the same stop. Returns trip, id,
    service_date, stop, ``arrived_at`` and ``departed_at`` (first and last
    observation), ``dwell_s`` and ``n_obs``. Rows without trip or vehicle are
    left out.
    """
    stays = _stays(log, RIDE, F.when(F.col("current_status") == STOPPED, F.col("stop")), seconds)
    stays = number_runs(stays, RIDE, ["_segment", "_run"], "place", "_stay").where(F.col("place").isNotNull())
    arrived, departed = F.min("first_at"), F.max("last_at")
    return stays.groupBy(*RIDE, F.col("place").alias("stop"), "_stay").agg(
        arrived.alias("arrived_at"),
        departed.alias("departed_at"),
        ((F.unix_micros(departed) - F.unix_micros(arrived)) / F.lit(1_000_000.0)).alias("dwell_s"),
        F.sum("n_obs").alias("n_obs"),
    ).drop("_stay")


# A trip id that comes back after a longer silence is another run of the trip.
RUN_GAP_SECONDS = 3600


def stop_hops(log: DataFrame, seconds: int = 300) -> DataFrame:
    """Every way of a vehicle from one stop to the next.

    Returns id, trip, ``run`` (its number), ``seq`` and ``passed_at`` of the observation that passes the first stop,
    from_stop, to_stop, the UTC ``hour`` of passing and the whole ``seconds`` taken.

    Consecutive observations of a vehicle's trip at one stop are one visit,
    passed at its last instant. Segments are shorter than the gap between two
    runs of a trip.
    """
    ride = ["id", "trip"]
    order = Window.partitionBy(*ride).orderBy("_segment", "_run")
    stays = _stays(log.where(F.col("stop").isNotNull()), ride, F.col("stop"), seconds)
    gap = F.unix_micros(F.lead("first_at").over(order)) - F.unix_micros("last_at")
    stays = stays.withColumn("_on", gap <= RUN_GAP_SECONDS * 1_000_000).withColumn("_next", F.lead("place").over(order))
    ended = F.sum((~F.coalesce("_on", F.lit(True))).cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    stays = stays.withColumn("run", F.coalesce(ended, F.lit(0)))
    visits = stays.where(~F.coalesce(F.col("_on") & (F.col("_next") == F.col("place")), F.lit(False)))
    passed = F.unix_micros("last_at")
    hops = visits.withColumn("_took", F.unix_micros(F.lead("last_at").over(order)) - passed).where("_on")
    return hops.select(
        *ride,
        "run",
        F.col("last_seq").alias("seq"),
        F.col("last_at").alias("passed_at"),
        F.col("place").alias("from_stop"),
        F.col("_next").alias("to_stop"),
        F.floor(F.pmod(passed, F.lit(86_400_000_000)) / 3_600_000_000).cast("int").alias("hour"),
        F.floor(F.col("_took") / 1_000_000).alias("seconds"),
    )


def usual_times(hops: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key``: ``hops``, and the smallest seconds that at least half (``median_s``) and nine tenths (``p90_s``) do not exceed."""
    took = hops.groupBy(*key, "seconds").agg(F.count(F.lit(1)).alias("_n"))
    took = took.withColumn("_upto", F.sum("_n").over(Window.partitionBy(*key).orderBy("seconds")))
    took = took.withColumn("_all", F.sum("_n").over(Window.partitionBy(*key)))
    return took.groupBy(*key).agg(
        F.sum("_n").alias("hops"),
        F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col("seconds"))).alias("median_s"),
        F.min(F.when(F.col("_upto") * 10 >= F.col("_all") * 9, F.col("seconds"))).alias("p90_s"),
    )


def stop_travel_times(log: DataFrame, seconds: int = 300) -> DataFrame:
    """Travel times from each stop to the next, by UTC hour of passing the first."""
    return usual_times(stop_hops(log, seconds), ["from_stop", "to_stop", "hour"])


# A vehicle that is silent for longer has left its stop and come back.
STAY_GAP_SECONDS = 600


def stop_stays(log: DataFrame, seconds: int = 300) -> DataFrame:
    """Stays of vehicles at stops, whatever their trip: id, stop, ``first_at`` and ``last_at``.

    A stay is a run of consecutive observations of a vehicle that are all ``STOPPED_AT`` one stop, without a silence
    longer than :data:`STAY_GAP_SECONDS`. Time segments are shorter than that.
    """
    parts = _stays(log, ["id"], F.when(F.col("current_status") == STOPPED, F.col("stop")), seconds)
    order = Window.partitionBy("id").orderBy("_segment", "_run")
    silent = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(order)) > STAY_GAP_SECONDS * 1_000_000
    goes_on = F.col("place").eqNullSafe(F.lag("place").over(order)) & ~silent
    parts = parts.withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("long"))
    parts = parts.withColumn("_stay", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stays = parts.where(F.col("place").isNotNull()).groupBy("id", F.col("place").alias("stop"), "_stay")
    return stays.agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")).drop("_stay")


def stop_peak_occupancy(log: DataFrame, seconds: int = 300) -> DataFrame:
    """Per stop: its ``stays``, the most ``vehicles`` standing there at one instant, and the first such instant.

    Stays include both of their ends. Arrivals and departures are summed in order of time, day by day, so a busy stop
    is spread over many tasks.
    """
    stays = stop_stays(log, seconds)
    # Stays of one vehicle that touch are one for the count of vehicles.
    order = Window.partitionBy("stop", "id").orderBy("first_at", "last_at")
    touches = F.coalesce(F.lag("last_at").over(order) >= F.col("first_at"), F.lit(False))
    left_open = F.coalesce(F.lead("first_at").over(order) <= F.col("last_at"), F.lit(False))
    stays = stays.withColumn("_comes", F.when(touches, 0).otherwise(1)).withColumn("_goes", F.when(left_open, 0).otherwise(-1))
    moves = F.array(
        F.struct(F.col("first_at").alias("at"), F.lit(0).alias("leaves"), F.col("_comes").alias("change")),
        F.struct(F.col("last_at").alias("at"), F.lit(1).alias("leaves"), F.col("_goes").alias("change")),
    )
    moves = stays.select("stop", F.inline(moves)).groupBy("stop", "at", "leaves").agg(
        F.sum("change").alias("change"), F.sum(1 - F.col("leaves")).alias("arrivals")
    )
    present = running_total(moves.withColumn("_day", utc_date("at")), ["stop"], "_day", ["at", "leaves"], "change", "vehicles")
    peak = F.max_by(F.struct("vehicles", "at"), F.struct("vehicles", -F.unix_micros("at")))
    return present.groupBy("stop").agg(F.sum("arrivals").alias("stays"), peak.alias("_peak")).select(
        "stop", "stays", "_peak.vehicles", F.col("_peak.at").alias("peak_at")
    )
