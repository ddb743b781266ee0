"""Distance per trip and service day, kept up to date while messages arrive in any order.

Points are stored by hour. What a trip has driven within five minutes is one
summary: the first and the last point and the legs between them. A micro-batch
summarises again only the stretches that its points fall into, and adds up the
summaries of these trips and days. Earlier messages are not read again, and of a
trip that runs all day only the last minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitpulse import schemas
from transitpulse.functions.geo import haversine_km, hundredths
from transitpulse.operators import decode, trips
from transitpulse.sources.index import ES_FORMAT, delete_documents, read_index, write_index
from transitpulse.streaming.runner import trigger_options
from transitpulse.streaming.stored import StoredRows, hour_of

_LINE = ["trip", "service_date"]
_STRETCH = [*_LINE, "segment"]
_PLACE = "updated_at timestamp, partition int, offset long, pos int, topic string, latitude double, longitude double"
_POINTS = f"trip string, service_date date, segment long, {_PLACE}"
_FIELDS = _PLACE.replace(" ", ":").replace(",:", ",")
_SUMMARIES = f"trip string, service_date date, segment long, first struct<{_FIELDS}>, last struct<{_FIELDS}>, inner long, version long"

_DOCUMENTS = "trip string, service_date date, total_distance_km double, doc_id string"


def trip_points(records: DataFrame) -> DataFrame:
    """Located points of trips with their service day, five-minute segment and hour (``part``)."""
    rows = decode.decode_positions(records, schemas.RECORD_KEY).where(F.col("event") != "remove")
    rows = trips.with_service_date(trips.located(rows, "updated_at"))
    place = [f.split()[0] for f in _PLACE.split(", ")]
    return rows.select(*_LINE, trips.time_segment("updated_at").alias("segment"), *place, hour_of("updated_at").alias("part"))


def _leg(a: str, b: str) -> F.Column:
    return F.coalesce(hundredths(haversine_km(f"{a}.latitude", f"{a}.longitude", f"{b}.latitude", f"{b}.longitude")), F.lit(0))


def summarise(points: DataFrame) -> DataFrame:
    """First and last point of every trip, day and segment, and the hundredths of a km between them (``inner``)."""
    point = F.struct(*[f.split()[0] for f in _PLACE.split(", ")])
    points = points.select(*_STRETCH, point.alias("point"))
    before = F.lag("point").over(Window.partitionBy(*_STRETCH).orderBy("point"))
    legs = points.withColumn("before", before)
    return legs.groupBy(*_STRETCH).agg(F.min("point").alias("first"), F.max("point").alias("last"), F.sum(_leg("before", "point")).alias("inner"))


def add_up(summaries: DataFrame) -> DataFrame:
    """Hundredths of a km per trip and day, with the legs that lead from one segment to the next."""
    before = F.lag("last").over(Window.partitionBy(*_LINE).orderBy("segment"))
    joined = summaries.withColumn("before", before)
    return joined.groupBy(*_LINE).agg(F.sum(F.col("inner") + _leg("before", "first")).alias("hundredths"))


def trip_distance_stream(
    records: DataFrame, folder: str, index: str, checkpoint: str, fmt: str = ES_FORMAT, trigger: dict | None = None, **options: str
) -> StreamingQuery:
    """Replace the documents of trips whose distance may have changed; trips that did not move have none."""
    spark = records.sparkSession
    points = StoredRows(spark, f"{folder}/points", _POINTS)
    summaries = StoredRows(spark, f"{folder}/summaries", _SUMMARIES)
    write_index(spark.createDataFrame([], _DOCUMENTS), index, "doc_id", fmt=fmt, **options)

    def settle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        try:
            hours = {r[0] for r in batch.select("part").distinct().collect()}
            if not hours:
                return
            points.add(batch, len(hours))
            touched = points.read(hours).join(batch.select(*_STRETCH).distinct(), _STRETCH, "left_semi")
            day = F.unix_date("service_date").cast("long").alias("part")
            days = {r[0] for r in batch.select(day).distinct().collect()}
            summaries.add(summarise(touched).select("*", F.lit(batch_id).cast("long").alias("version"), day), len(days))
            newest = F.max_by(F.struct("first", "last", "inner"), "version").alias("s")
            known = summaries.read(days).join(batch.select(*_LINE).distinct(), _LINE, "left_semi").groupBy(*_STRETCH).agg(newest)
            totals = add_up(known.select(*_STRETCH, "s.*")).withColumn("doc_id", F.to_json(F.struct(*_LINE))).persist()
            moved = totals.where("hundredths <> 0").select(*_LINE, (F.col("hundredths") / 100).alias("total_distance_km"), "doc_id")
            write_index(moved, index, "doc_id", fmt=fmt, **options)
            delete_documents(totals.where("hundredths = 0"), index, "doc_id", fmt=fmt, **options)
            totals.unpersist()
        finally:
            batch.unpersist()

    return (
        trip_points(records)
        .writeStream.foreachBatch(settle)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def read_distances(spark: SparkSession, index: str, fmt: str = ES_FORMAT, **options: str) -> DataFrame:
    return read_index(spark, index, "doc_id", _DOCUMENTS, fmt=fmt, **options).drop("doc_id")
