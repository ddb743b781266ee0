"""Jobs over count snapshots read back as text (``count_snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.operators import snapshots
from transitpulse.session import job_dir
from transitpulse.sources import tables
from transitpulse.sources.index import rebuild_index


def snapshot_distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows of all snapshots over their four text fields."""
    return snapshots.distinct_rows(tables.count_snapshot_lines(spark, base_dir))


def distinct_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trips found in the snapshots."""
    return snapshots.distinct_trips(tables.count_snapshot_lines(spark, base_dir))


def snapshot_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed trip points of the snapshots."""
    return snapshots.snapshot_points(tables.count_snapshot_lines(spark, base_dir))


def snapshot_to_distance_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance per snapshot file and trip, published to the distance index.

    The index holds one document per file and trip; a rerun replaces them.
    """
    dist = snapshots.snapshot_distance(tables.count_snapshot_lines(spark, base_dir))
    docs = dist.withColumn("doc_id", F.to_json(F.struct("file_name", "trip")))
    stored = rebuild_index(docs, job_dir(spark, "snapshot_distance_index", base_dir))
    return stored.select("file_name", "trip", "total_distance_km")
