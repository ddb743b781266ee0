"""Decode the feed's message log into flat vehicle positions.

A message value is a UTF-8 JSON envelope ``{"event": name, "data": ...}``.
``data`` is an array of vehicle resources for a ``reset`` snapshot and a
single resource otherwise. Everything here works on batch and streaming
frames alike.

* :func:`decode_positions` is the hot path. It parses each value once,
  straight into the typed resource schema (object first, array when the
  data is a list), and only unusual shapes fall back to element-by-element
  parsing. A field of the wrong JSON kind (a number sent as text) is null
  and the rest of the row is kept.
* :func:`parse_envelope` keeps ``data`` as a variant, for jobs that need
  its raw JSON or its kind: envelope listings, reset expansion and the
  reject quarantine.

Row selection (accepted event names, object elements, rejects) is written
into generator expressions rather than filters. The optimizer pushes a
filter below the projection that computes it, which would copy the JSON
parse into the filter and run it twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitpulse.functions.geo import geo_point
from transitpulse.schemas import POSITION_COLUMNS, RESOURCE

# Event names the consumer turns into positions.
ACCEPTED_EVENTS = ("reset", "update", "remove")

_CORRUPT = "_corrupt"
ENVELOPE_SCHEMA = f"event string, data string, {_CORRUPT} string"
# JSON has no NaN or infinity: a number sent as the text "NaN" is text of the
# wrong kind (null), and a bare NaN token makes the value malformed.
_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_ENVELOPE_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", **_JSON_OPTIONS}


def value_text(value: str | Column = "value") -> Column:
    """The message value as text, or null when it is not valid UTF-8."""
    value = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(value.cast("string"))


def message_text(value: str | Column = "value") -> Column:
    """The message value's text if it is one JSON object with nothing after it, else null."""
    text = value_text(value)
    whole = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(whole & F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), text)


def text_or_null(value: Column) -> Column:
    """A variant's text if it was sent as JSON text, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def instant_or_null(text: Column) -> Column:
    """The instant of an ISO-8601 text with date, time and offset; null for anything less."""
    complete = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$")
    return F.when(complete, text.try_cast("timestamp"))


def parse_envelope(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Adds ``event`` (text), ``data`` (variant), ``json`` (its text) and ``malformed`` (boolean).

    ``malformed`` is true when the value is null, not UTF-8, or not one
    complete JSON object; such records get nulls. An object that repeats a
    key has no variant form; its ``json`` is there all the same.

    The envelope columns come out of a generator: a later filter on them (an
    event name, say) then stays above the parse instead of being rewritten
    into a second parse below it.
    """
    text = message_text()
    env = F.from_json(text, ENVELOPE_SCHEMA, _ENVELOPE_OPTIONS)
    data = F.from_json(text, f"data variant, {_CORRUPT} string", _ENVELOPE_OPTIONS)
    parsed = records.select(*keep, F.col("timestamp"), text.alias("_text"), env.alias("_env"), data.alias("_data"))
    malformed = F.col("_text").isNull() | F.col(f"_env.{_CORRUPT}").isNotNull()
    json = F.when(F.col(f"_data.{_CORRUPT}").isNotNull(), F.col("_env.data")).otherwise(data_json("_data.data"))
    fields = F.struct(
        F.when(~malformed, F.col("_env.event")).alias("event"),
        F.when(~malformed, F.col("_data.data")).alias("data"),
        F.when(~malformed, json).alias("json"),
        malformed.alias("malformed"),
    )
    return parsed.select(*keep, "timestamp", F.inline(F.array(fields)))


def data_json(data: str | Column = "data") -> Column:
    """JSON text of the ``data`` member, null when missing or JSON null."""
    data = F.col(data) if isinstance(data, str) else data
    return F.when(~F.is_variant_null(data), F.to_json(data))


def accepted(events: Sequence[str] = ACCEPTED_EVENTS, event: str = "event") -> Column:
    """True when the event name is exactly one of ``events``; false for null."""
    return F.coalesce(F.col(event).isin(list(events)), F.lit(False))


def filter_events(envelopes: DataFrame, events: Sequence[str] = ACCEPTED_EVENTS) -> DataFrame:
    """Envelopes whose event name is exactly one of ``events`` (case and blanks count)."""
    return envelopes.where(accepted(events))


def _elements(data: Column) -> Column:
    """``data`` as a list: its elements when it is an array, else itself."""
    return F.coalesce(F.try_variant_get(data, "$", "array<variant>"), F.array(data))


def _object_elements(data: Column) -> Column:
    """Object elements of a variant ``data`` with their index, parsed with the typed schema.

    An array gives its object elements, an object gives itself at ``pos`` 0;
    strings (even ones holding JSON), numbers, nulls and empty arrays give
    nothing. Each element is serialised once.
    """
    texts = F.transform(_elements(data), lambda e, i: F.struct(i.cast("int").alias("pos"), F.to_json(e).alias("j")))
    objects = F.filter(texts, lambda t: t["j"].startswith("{"))
    return F.transform(
        objects, lambda t: F.struct(t["pos"].alias("pos"), F.from_json(t["j"], RESOURCE, _JSON_OPTIONS).alias("resource"))
    )


def expand_resources(
    envelopes: DataFrame, keep: Sequence[str] = (), events: Sequence[str] = ACCEPTED_EVENTS
) -> DataFrame:
    """One row per object element of ``data`` of an accepted event: ``pos`` (0-based) and ``resource``."""
    elements = F.when(accepted(events), _object_elements(F.col("data")))
    return envelopes.select(*keep, "timestamp", "event", F.inline(elements))


def flatten_positions(resources: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The flat 16-column position record (plus ``keep`` columns first)."""
    attrs = "resource.attributes"
    fields = {
        "timestamp": F.col("timestamp"),
        "event": F.col("event"),
        "id": F.col("resource.id"),
        "type": F.col("resource.type"),
        "coordinates": geo_point(f"{attrs}.longitude", f"{attrs}.latitude"),
        "route": F.col("resource.relationships.route.data.id"),
        "stop": F.col("resource.relationships.stop.data.id"),
        "trip": F.col("resource.relationships.trip.data.id"),
    }
    for name in ("id", "type", "route", "stop", "trip"):
        fields[name] = text_or_null(fields[name])
    for name in ("current_status", "label"):
        fields[name] = text_or_null(F.col(f"{attrs}.{name}"))
    fields["updated_at"] = instant_or_null(text_or_null(F.col(f"{attrs}.updated_at")))
    cols = [fields.get(c, F.col(f"{attrs}.{c}")).alias(c) for c in POSITION_COLUMNS]
    return resources.select(*keep, *cols)


_TYPED_OBJECT = T.StructType([T.StructField("event", T.StringType()), T.StructField("data", RESOURCE)])
_TYPED_ARRAY = T.StructType([T.StructField("event", T.StringType()), T.StructField("data", T.ArrayType(RESOURCE))])


def _indexed(resources: Column) -> Column:
    """``array<resource>`` to ``array<struct<pos, resource>>`` without JSON-null elements."""
    pairs = F.transform(resources, lambda r, i: F.struct(i.cast("int").alias("pos"), r.alias("resource")))
    return F.filter(pairs, lambda p: p["resource"].isNotNull())


def decode_positions(
    records: DataFrame,
    keep: Sequence[str] = (),
    events: Sequence[str] = ACCEPTED_EVENTS,
    once_by: Sequence[str] = (),
    every_record: bool = False,
) -> DataFrame:
    """Message records (``value``, ``timestamp`` and ``keep`` columns) to positions.

    Output: ``keep`` columns, ``pos`` and the 16 position columns. Works on
    streaming frames and does not reorder. With ``once_by`` (some of the
    ``keep`` columns) copies of a record are dropped after parsing and before
    expansion, so a stream remembers one key per record. With ``every_record``
    a record without positions gives one row, whose ``pos`` is null.

    The common shapes are parsed once, straight into the typed schema: an
    object ``data`` (updates and removals) and an array of objects (resets).
    Only other shapes (a string, null, or an array mixing objects with other
    values) take the slower element-by-element path, which yields a row for
    each object element and nothing for the rest. The event check is part of
    the generator, not a filter, so the optimizer has no predicate to copy
    below the parse.
    """
    keep = list(keep)
    rows = records.select(
        *keep, "timestamp", message_text().alias("_text")
    ).select(*keep, "timestamp", "_text", F.from_json(F.col("_text"), _TYPED_OBJECT, _JSON_OPTIONS).alias("_o"))
    as_array = F.from_json(F.col("_text"), _TYPED_ARRAY, _JSON_OPTIONS)["data"]
    other = _object_elements(F.from_json(F.col("_text"), "data variant", _JSON_OPTIONS)["data"])
    elements = (
        F.when(~accepted(events, "_o.event"), F.lit(None))
        .when(
            F.col("_o.data").isNotNull(),
            F.array(F.struct(F.lit(0).alias("pos"), F.col("_o.data").alias("resource"))),
        )
        .otherwise(F.coalesce(_indexed(as_array), other))
    )
    expand = F.inline_outer if every_record else F.inline
    if once_by:
        rows = rows.select(*keep, "timestamp", F.col("_o.event").alias("event"), elements.alias("_elements"))
        rows = rows.dropDuplicates(list(once_by))
        res = rows.select(*keep, "timestamp", "event", expand("_elements"))
    else:
        res = rows.select(*keep, "timestamp", F.col("_o.event").alias("event"), expand(elements))
    return flatten_positions(res, [*keep, "pos"])


def reject_reasons(
    records: DataFrame,
    keep: Sequence[str] = (),
    events: Sequence[str] = ACCEPTED_EVENTS,
) -> DataFrame:
    """Records that yield no position, with the first reason that applies.

    ``malformed``: the value is null, not UTF-8, or not a JSON object;
    ``unknown_event``: the event is missing, null or not accepted;
    ``bad_payload``: ``data`` is missing, null, or neither object nor array.
    A reset with an empty array is not a reject.
    """
    env = parse_envelope(records, keep)
    kind_ok = F.coalesce(F.col("json").substr(1, 1).isin("{", "["), F.lit(False))
    reason = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(~accepted(events), F.lit("unknown_event"))
        .when(~kind_ok, F.lit("bad_payload"))
    )
    # Rejects come out of a generator so that no filter repeats the checks.
    only_rejects = F.when(reason.isNotNull(), F.array(F.struct(reason.alias("reason"))))
    return env.select(*keep, "timestamp", F.inline(only_rejects))
