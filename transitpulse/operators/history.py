"""Position history: compaction and index documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.geo import geo_point_or_null
from transitpulse.schemas import POSITION_COLUMNS


def compact_history(log: DataFrame) -> DataFrame:
    """Each ``seq`` once: an at-least-once sink writes replays as identical copies.

    Copies are identical rows, so a full-row ``distinct`` keeps one of each:
    a hash aggregate with a map-side combine and one shuffle. A sequence
    number has at most a handful of copies, so no key is hot.
    """
    return log.distinct()


def index_documents(log: DataFrame) -> DataFrame:
    """Documents for the positions index, one per observation.

    ``doc_id`` is ``seq`` in decimal, so a rerun replaces documents instead of
    adding them. ``coordinates`` is the geo point ``[longitude, latitude]``,
    or null unless both parts are present (an index rejects half a point).
    """
    rows = compact_history(log)
    cols = [F.col("seq").cast("string").alias("doc_id")]
    for c in POSITION_COLUMNS:
        cols.append(geo_point_or_null("longitude", "latitude").alias(c) if c == "coordinates" else F.col(c))
    return rows.select(*cols)


# JSON text written for instants: ISO-8601 to the microsecond, with offset.
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _resource() -> F.Column:
    def rel(name):
        return F.struct(F.when(F.col(name).isNotNull(), F.struct(F.col(name).alias("id"))).alias("data")).alias(name)

    attrs = F.struct(
        *[
            F.col(c)
            for c in (
                "bearing",
                "current_status",
                "current_stop_sequence",
                "label",
                "latitude",
                "longitude",
                "speed",
                "updated_at",
            )
        ]
    ).alias("attributes")
    return F.struct(F.col("id"), F.col("type"), attrs, F.struct(rel("route"), rel("stop"), rel("trip")).alias("relationships"))


def encode_positions(rows: DataFrame) -> DataFrame:
    """Position rows back to feed envelopes ``(seq, timestamp, value)``.

    ``reset`` rows become a one-element snapshot array, ``remove`` rows carry
    only ``id`` and ``type``, other rows one full resource. Null ids give a
    relationship with null ``data``, as the feed sends them.
    """
    opts = {"timestampFormat": ISO_INSTANT, "ignoreNullFields": "false"}
    resource = F.to_json(_resource(), opts)
    data = (
        F.when(F.col("event") == "reset", F.concat(F.lit("["), resource, F.lit("]")))
        .when(F.col("event") == "remove", F.to_json(F.struct("id", "type"), opts))
        .otherwise(resource)
    )
    # The data is JSON already, so it is put into the envelope as it is.
    event = F.rtrim(F.to_json(F.struct("event"), opts), F.lit("}"))
    value = F.concat(event, F.lit(',"data":'), data, F.lit("}"))
    return rows.select("seq", "timestamp", value.cast("binary").alias("value"))
