"""Vehicles that drop out of the live feed and when they come back, in any order of messages.

Removals and sightings are stored by hour. A micro-batch looks again at the
removals that its rows can change: those in the hours of its rows and in the two
hours before, of its own vehicles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitpulse.operators import decode
from transitpulse.sources.index import ES_FORMAT, read_index, write_index
from transitpulse.streaming.runner import trigger_options
from transitpulse.streaming.stored import HOUR, StoredRows, hour_of

BACK_WITHIN_HOURS = 2

_ROWS = "id string, at timestamp, removed boolean"
_DOCUMENTS = "id string, removed_at timestamp, back_at timestamp, outage_ms long, doc_id string"


def sightings(records: DataFrame) -> DataFrame:
    """When a vehicle was seen or ``removed``, with the hour (``part``)."""
    rows = decode.decode_positions(records).where(F.col("id").isNotNull())
    return rows.select("id", F.col("timestamp").alias("at"), (F.col("event") == "remove").alias("removed"), hour_of("timestamp").alias("part"))


def outages(rows: DataFrame, hours: int = BACK_WITHIN_HOURS) -> DataFrame:
    """Every removal once, with the vehicle's first return within ``hours`` after it.

    Returns within the hour of the removal are found in the hour's own rows. Of later hours, only the first return
    matters. A vehicle that reports without pause is thus spread over many tasks.
    """
    micros, seen = F.unix_micros("at"), F.when(~F.col("removed"), F.col("at"))
    # Newest first, so that what precedes a row is later than it.
    later = Window.partitionBy("id", "part").orderBy(micros.desc()).rangeBetween(Window.unboundedPreceding, -1)
    hours_before = F.explode(F.array(*[F.col("part") - h for h in range(1, hours + 1)])).alias("part")
    first = rows.where("not removed").groupBy("id", "part").agg(F.min("at").alias("at"))
    after = first.select("id", hours_before, "at").groupBy("id", "part").agg(F.min("at").alias("_after"))
    gone = rows.withColumn("_soon", F.min(seen).over(later)).where("removed").join(after, ["id", "part"], "left")
    back = F.coalesce("_soon", "_after")
    away = F.unix_micros(back) - micros
    back = F.when(away <= hours * HOUR * 1_000_000, back)
    return gone.select("id", F.col("at").alias("removed_at"), back.alias("back_at"), "part").withColumn(
        "outage_ms", F.floor((F.unix_micros("back_at") - F.unix_micros("removed_at")) / 1000)
    )


def outage_stream(
    records: DataFrame, folder: str, index: str, checkpoint: str, fmt: str = ES_FORMAT, trigger: dict | None = None, **options: str
) -> StreamingQuery:
    """Keep an index of outages, one document per vehicle and removal, up to date while messages arrive."""
    spark = records.sparkSession
    stored = StoredRows(spark, f"{folder}/sightings", _ROWS)
    write_index(spark.createDataFrame([], _DOCUMENTS), index, "doc_id", fmt=fmt, **options)

    def settle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        try:
            touched = {r[0] for r in batch.select("part").distinct().collect()}
            if not touched:
                return
            stored.add(batch, len(touched))
            around = range(-BACK_WITHIN_HOURS, BACK_WITHIN_HOURS + 1)
            rows = stored.read(h + i for h in touched for i in around).join(batch.select("id").distinct(), "id", "left_semi")
            due = {h - i for h in touched for i in range(BACK_WITHIN_HOURS + 1)}
            found = outages(rows).where(F.col("part").isin(due)).drop("part")
            write_index(found.withColumn("doc_id", F.to_json(F.struct("id", F.unix_micros("removed_at")))), index, "doc_id", fmt=fmt, **options)
        finally:
            batch.unpersist()

    return (
        sightings(records)
        .writeStream.foreachBatch(settle)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def read_outages(spark: SparkSession, index: str, fmt: str = ES_FORMAT, **options: str) -> DataFrame:
    return read_index(spark, index, "doc_id", _DOCUMENTS, fmt=fmt, **options).drop("doc_id")
