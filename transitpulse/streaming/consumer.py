"""The consumer: one decoded message stream feeding the live jobs.

* :func:`position_index_stream` appends positions to the search index;
* :func:`history_stream` appends them to a day-partitioned Parquet history;
* :func:`count_snapshot_stream` keeps cumulative counts per trip and
  position and replaces a headerless CSV snapshot at every trigger;
* :func:`status_publication_stream` keeps sliding status counts and
  publishes the newest closed window to an index at every trigger.

:func:`start_consumer` runs them together: messages are decoded once, into the
history, and the other jobs follow its files. Started alone, a job decodes the
messages itself.

All of them checkpoint, so a restart resumes where the last committed
micro-batch ended. Record copies (same topic, partition and offset) are
removed with streaming deduplication state, except in the index, where a copy
rewrites the same document. Aggregates keep every key (complete mode), so
late rows always count; a large deployment should use the RocksDB state
store provider.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitpulse import schemas
from transitpulse.functions.geo import utc_date
from transitpulse.operators import activity, decode
from transitpulse.sources.index import write_index
from transitpulse.sources.snapshots import write_position_counts
from transitpulse.streaming.runner import LiveTable, run_to_end, stream_files, trigger_options

RECORD_KEY = schemas.RECORD_KEY
POSITION_KEY = [*RECORD_KEY, "pos"]


def decoded(records: DataFrame, once: bool = True) -> DataFrame:
    """Stream of positions, keyed by (topic, partition, offset, pos).

    With ``once``, copies of a record are dropped before it is expanded. A
    source with fewer partitions than cores is split at the source (Kafka's
    ``minPartitions``). Rows of :func:`decoded_history` are positions already
    and stay as they are.
    """
    if "value" not in records.columns:
        return records
    return decode.decode_positions(records, RECORD_KEY, once_by=RECORD_KEY if once else ())


def position_doc_id() -> F.Column:
    """Same record, same document: the id is the record's place in the log."""
    return F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"), F.col("pos").cast("string"))


def position_index_stream(
    records: DataFrame,
    target: str,
    checkpoint: str,
    fmt: str = "org.elasticsearch.spark.sql",
    trigger: dict | None = None,
    **options: str,
) -> StreamingQuery:
    """Append every decoded position to the positions index.

    Each micro-batch is written with deterministic document ids, so a replayed
    batch or a copied record replaces documents instead of adding them. A
    failing write fails the query.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = batch.withColumn("doc_id", position_doc_id())
        write_index(docs, target, "doc_id", fmt=fmt, **options)

    return (
        decoded(records, once=False)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def history_stream(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append decoded positions, each record once, to Parquet partitioned by UTC day.

    The file sink commits each micro-batch atomically through its log, so a
    restart neither loses nor repeats rows. Record copies are removed with
    deduplication state that keeps the key of every record.
    """
    rows = decoded(records)
    rows = rows.withColumn("day", utc_date("timestamp"))
    return (
        rows.writeStream.format("parquet")
        .partitionBy("day")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_options(trigger))
        .start()
    )


def decoded_history(spark: SparkSession, path: str) -> DataFrame:
    """Stream of the positions that :func:`history_stream` writes to ``path``, once it has started."""
    return stream_files(spark, schemas.POSITION_HISTORY, path).drop("day")


def _observations(records: DataFrame) -> DataFrame:
    return decoded(records).where(F.col("event") != "remove")


def count_snapshot_stream(
    records: DataFrame,
    snapshot_path: str,
    serving_path: str,
    checkpoint: str,
    name: str = "position_counts_live",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Cumulative counts per (trip, longitude, latitude), published at every trigger.

    Each micro-batch that brings input publishes the whole current result as
    ``global_temp.<name>``, stored under ``serving_path``, and replaces the CSV
    snapshot with it. The name answers from the start, also after a restart
    without new input.
    """
    counts = activity.position_counts(_observations(records))
    live = LiveTable(records.sparkSession, name, serving_path, counts.schema)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_position_counts(live.publish(batch), snapshot_path)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def status_doc_id() -> F.Column:
    """One document per (status, window start); a null status stays distinct from any text."""
    return F.to_json(F.struct("id", "window_start"))


def status_publication_stream(
    records: DataFrame,
    index_target: str,
    serving_path: str,
    checkpoint: str,
    name: str = "status_counts_live",
    fmt: str = "org.elasticsearch.spark.sql",
    trigger: dict | None = None,
    length: str = activity.STATUS_WINDOW,
    slide: str = activity.STATUS_SLIDE,
    **options: str,
) -> StreamingQuery:
    """Sliding status counts, with the newest closed window published at every trigger.

    Every count is kept and the whole result is re-emitted (complete mode):
    late rows always count, and state grows with the number of windows. The
    complete counts answer as ``global_temp.<name>`` from the start. At
    each micro-batch, the rows of the newest window that ended strictly before
    the batch started go to the index, one document per (status, window
    start), replacing earlier versions.
    """
    counts = activity.status_counts(_observations(records), length, slide)
    live = LiveTable(records.sparkSession, name, serving_path, counts.schema)

    def publish(batch: DataFrame, batch_id: int) -> None:
        as_of = dt.datetime.now(dt.timezone.utc)
        latest = activity.latest_closed_window(live.publish(batch), as_of).withColumn("doc_id", status_doc_id())
        write_index(latest, index_target, "doc_id", fmt=fmt, **options)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def start_consumer(records: DataFrame, folders: dict[str, str], index_format: str = "org.elasticsearch.spark.sql", trigger: dict | None = None) -> list[StreamingQuery]:
    """Decode one message stream into the history, and feed the index, count and status jobs from there.

    ``folders`` names ``history``, ``index``, ``snapshot``, ``counts``, ``status``,
    ``status_index`` and ``checkpoints``; each query has its own checkpoint, so
    each can stop and resume alone. Live results follow the history by one
    trigger at most. An ``availableNow`` trigger decodes all messages first.
    """
    ck = folders["checkpoints"]
    history = history_stream(records, folders["history"], f"{ck}/history", trigger=trigger)
    if trigger and trigger.get("availableNow"):
        run_to_end(history)
    positions = decoded_history(records.sparkSession, folders["history"])
    return [
        history,
        position_index_stream(positions, folders["index"], f"{ck}/history-index", fmt=index_format, trigger=trigger),
        count_snapshot_stream(positions, folders["snapshot"], folders["counts"], f"{ck}/history-counts", trigger=trigger),
        status_publication_stream(
            positions, folders["status_index"], folders["status"], f"{ck}/history-status", fmt=index_format, trigger=trigger
        ),
    ]
