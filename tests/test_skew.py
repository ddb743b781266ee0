"""A key holding most rows is still spread over many tasks."""

import datetime as dt

from pyspark.sql import functions as F

from transitpulse.operators import trips

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _hot_log(spark, n=60_000, hot_share=0.6):
    hot = F.col("id") < int(n * hot_share)
    return spark.range(n).select(
        F.col("id").alias("seq"),
        F.lit("update").alias("event"),
        F.when(hot, F.lit("bench")).otherwise(F.concat(F.lit("t"), (F.col("id") % 50).cast("string"))).alias("trip"),
        (F.lit(42.0) + (F.col("id") % 97) / 1000).alias("latitude"),
        (F.lit(-71.0) + (F.col("id") % 89) / 1000).alias("longitude"),
        F.timestamp_micros(F.lit(int(T0.timestamp() * 1_000_000)) + F.col("id") * 30_000_000).alias("updated_at"),
    )


def test_hot_trip_is_split_across_partitions(spark):
    # Small test data would be coalesced into one partition; look at the
    # hash partitioning itself.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        pts = trips.history_points(_hot_log(spark))
        sizes = [r["count"] for r in pts.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        spark.conf.set(key, before)
    assert len(sizes) >= 6
    assert max(sizes) / sum(sizes) < 0.3


def test_hot_trip_distance_is_exact(spark):
    log = _hot_log(spark, n=6_000)
    fine = {r.trip: r.total_distance_km for r in trips.trip_distance(log, seconds=60).collect()}
    coarse = {r.trip: r.total_distance_km for r in trips.trip_distance(log, seconds=10 ** 9).collect()}
    assert fine == coarse and "bench" in fine
