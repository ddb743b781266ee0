"""Jobs over the archived position history (``position_log``).

Each job takes the Spark session and the folder that holds the tables and
returns a DataFrame. Jobs that publish somewhere write first, under the
session's shared work folder, and return what was written as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse import schemas
from transitpulse.operators import activity, bunching, decode, forecast, history, journeys, presence, quality, service, simplify, tiles, trips, zones
from transitpulse.session import job_dir, new_run_dir
from transitpulse.sources import tables
from transitpulse.sources.index import rebuild_index
from transitpulse.sources.snapshots import newest_position_counts, replace_position_counts

# Instant at which the status report is taken: windows ending strictly
# before it are closed.
REPORT_AS_OF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)

# Arrivals are forecast from this instant on, and learnt from what lies before.
FORECAST_FROM = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)


def position_log_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the at-least-once history and write it as a new table version."""
    compacted = history.compact_history(tables.position_log(spark, base_dir))
    out = new_run_dir(spark, "position_history")
    compacted.write.mode("overwrite").parquet(out)
    return spark.read.schema(schemas.POSITION_LOG).parquet(out)


def index_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position documents keyed by ``seq``, written to the positions index."""
    docs = history.index_documents(tables.position_log(spark, base_dir))
    return rebuild_index(docs, job_dir(spark, "positions_index", base_dir))


def position_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation counts per trip and exact position."""
    log = tables.position_log(spark, base_dir).select("seq", "event", "trip", "longitude", "latitude")
    return activity.position_counts(activity.observations(log))


def snapshot_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position counts written as the newest headerless CSV snapshot and read back."""
    counts = position_counts(spark, base_dir)
    folder = job_dir(spark, "count_snapshot", base_dir)
    replace_position_counts(counts, folder)
    return newest_position_counts(spark, folder)


def _observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.observations(
        tables.position_log(spark, base_dir).select("seq", "event", "timestamp", "current_status")
    )


def status_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations per status in 30 s windows sliding every 15 s."""
    return activity.status_counts(_observations(spark, base_dir))


def status_window_counts_2h(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations per status in 2 h windows sliding every hour."""
    return activity.status_counts(_observations(spark, base_dir), "2 hours", "1 hour")


def closed_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status window counts of windows closed before the report instant."""
    return activity.status_counts_before(_observations(spark, base_dir), REPORT_AS_OF)


def latest_closed_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every status row of the newest closed window, as the publication sends it."""
    return activity.newest_window_counts(tables.position_log(spark, base_dir), REPORT_AS_OF)


def vehicle_latest_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every vehicle was last seen: the live map layer."""
    return activity.latest_positions(tables.position_log(spark, base_dir))


def stop_dwell_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stand of a vehicle at a stop, with its length."""
    return activity.stop_dwell_times(tables.position_log(spark, base_dir))


def stop_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Travel times between consecutive stops by hour of day, the basis for timetables."""
    return activity.stop_travel_times(tables.position_log(spark, base_dir))


def position_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every observation with the reason why its fix is unusable, if any.

    The rows are also stored, in one pass: usable ones under ``table=history``,
    the others under ``table=quarantine``.
    """
    checked = quality.check_fixes(tables.position_log(spark, base_dir))
    out = new_run_dir(spark, "checked_history")
    table = F.when(F.col("reason").isNull(), "history").otherwise("quarantine")
    checked.withColumn("table", table).write.partitionBy("table").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select("seq", "reason")


def map_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable positions and their vehicles per map tile, from the whole world to a street corner."""
    log = tables.position_log(spark, base_dir)
    return tiles.map_tiles(quality.clean_fixes(log, "seq", "id", "latitude", "longitude"))


def trip_lines_simplified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vehicle's daily trip reduced to the points that shape its line, never more than 10 m off."""
    log = tables.position_log(spark, base_dir)
    points = quality.clean_fixes(log, "trip", "id", "seq", "updated_at", "latitude", "longitude")
    points = trips.with_service_date(points.dropna(subset=["trip", "id", "updated_at"]))
    return simplify.simplified_lines(points, activity.RIDE, new_run_dir(spark, "simplified_lines"))


def slow_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depots, terminals and jams of every day: where vehicles gather or crawl, at stops or not."""
    fixes = quality.clean_fixes(tables.position_log(spark, base_dir), "seq", "id", "speed", "updated_at", "latitude", "longitude")
    slow = trips.with_service_date(fixes.where((F.col("speed") <= zones.SLOW) & F.col("updated_at").isNotNull()))
    return zones.slow_zones(slow, new_run_dir(spark, "slow_zones"))


def stop_journey_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fast one can get from any stop to any other, from observed travel times."""
    times = activity.usual_times(activity.stop_hops(tables.position_log(spark, base_dir)), ["from_stop", "to_stop"])
    links = times.select("from_stop", "to_stop", F.col("median_s").alias("seconds"))
    return journeys.quickest_journeys(links, new_run_dir(spark, "journeys"))


def stop_arrival_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each vehicle will reach its next stop, as of passing the last one, by a model of past runs.

    The fitted model is stored, and beside it a report of its error and that of the median as a plain forecast.
    """
    folder = new_run_dir(spark, "arrival_forecast")
    activity.stop_hops(tables.position_log(spark, base_dir)).write.parquet(f"{folder}/hops")
    hops = spark.read.parquet(f"{folder}/hops")
    reached = F.unix_micros("passed_at") + (F.col("seconds") + 1) * 1_000_000  # or a little earlier
    past = reached <= int(FORECAST_FROM.timestamp()) * 1_000_000
    forecast.usual_hops(hops.where(past)).write.parquet(f"{folder}/usual")
    forecast.with_pace(hops, spark.read.parquet(f"{folder}/usual")).write.parquet(f"{folder}/paced")
    paced = spark.read.parquet(f"{folder}/paced")
    model = None
    if not paced.where(past).isEmpty():
        forecast.fit(paced.where(past)).save(f"{folder}/model")
        model = PipelineModel.load(f"{folder}/model")
    found = forecast.forecast(paced.where(F.col("passed_at") >= F.lit(FORECAST_FROM)), model)
    error = lambda column: F.sum(F.abs(F.col(column) - F.col("seconds")))
    found.agg(error("predicted_s").alias("forecast_error"), error("usual").alias("plain_error")).write.parquet(f"{folder}/report")
    return found.select("seq", "id", "trip", "from_stop", "to_stop", "passed_at", F.col("seconds").alias("actual_s"), "predicted_s")


def route_active_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles active on each route per hour, day, week and month, from stored hourly summaries."""
    folder = new_run_dir(spark, "active_vehicles")
    presence.summarise_hours(tables.position_log(spark, base_dir)).write.parquet(folder)
    return presence.active_vehicles(spark.read.parquet(folder))


def route_service_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily report of every route, published to the report index."""
    log = tables.position_log(spark, base_dir)
    needed = ["seq", "event", "id", "trip", "route", "updated_at", "latitude", "longitude"]
    folder = new_run_dir(spark, "service_report")
    quality.check_fixes(log.select(*needed)).write.parquet(folder)
    report = service.route_service_report(spark.read.parquet(folder), bunching.route_bunching(log))
    return rebuild_index(report, job_dir(spark, "service_report_index", base_dir))


def stop_peak_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many vehicles stand at each stop at once, at most, and when: what bays are planned by."""
    return activity.stop_peak_occupancy(tables.position_log(spark, base_dir))


def route_bunching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Episodes in which two vehicles of a route run within half a kilometre of each other."""
    return bunching.route_bunching(tables.position_log(spark, base_dir))


def trip_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive legs of every trip with their rounded length."""
    return trips.trip_legs(tables.position_log(spark, base_dir))


def trip_trajectory_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trip's ordered points per 5-minute segment: the map layer that stays bounded per row."""
    return trips.trajectory_segments(tables.position_log(spark, base_dir))


def trip_trajectories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trip's ordered list of points."""
    return trips.trip_trajectories(tables.position_log(spark, base_dir))


def trip_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance per trip, published to the distance index with the trip as id."""
    dist = trips.trip_distance(tables.position_log(spark, base_dir))
    return rebuild_index(dist, job_dir(spark, "distance_index", base_dir))


def trip_speed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average and top leg speed of every trip, vehicle and service date, for spotting bad fixes."""
    return trips.trip_speed_profile(tables.position_log(spark, base_dir))


def trip_distance_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance per trip and service date."""
    return trips.trip_distance_by_day(tables.position_log(spark, base_dir))


def message_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position history encoded as feed messages and decoded again.

    Every ``reset``/``update`` row must come back unchanged; a ``remove``
    keeps its identity and nothing else.
    """
    log = history.compact_history(tables.position_log(spark, base_dir))
    log = log.where(F.col("event").isin(*decode.ACCEPTED_EVENTS))
    messages = history.encode_positions(log)
    decoded = decode.decode_positions(messages, ["seq"])
    return decoded.select("seq", *schemas.POSITION_COLUMNS)
