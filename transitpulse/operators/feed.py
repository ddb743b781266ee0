"""Captured server-sent-event lines to frames and keyed messages.

A capture is one session of the feed, stored as numbered lines. An
``event:`` line names the ``data:`` lines that follow it until the next
``event:`` line; each data line whose text after the prefix is one JSON
value becomes a frame. Frames are published one message per frame, keyed by
the whole epoch second the line was received.

Forward-filling the name and the running volume run per capture in line
order, split into blocks of lines so that one long capture is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.operators.sequence import forward_fill, running_total
from transitpulse.operators.trips import count_segment

# Lines per ordered block of a capture. Snapshot lines can be ~60 KB, so a
# block holds at most a few hundred MB.
LINES_PER_BLOCK = 4_096

_BLOCK = "_block"
EVENT_PREFIX = "event:"
DATA_PREFIX = "data:"
BLANKS = " \t\r\n\f\v"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_c"}


def assemble_frames(lines: DataFrame, block: int = LINES_PER_BLOCK) -> DataFrame:
    """Frames ``(capture_id, line_no, received_at, event, data)``.

    ``event`` is the trimmed text after the latest ``event:`` line of the
    capture; ``data`` is the JSON text after ``data:`` (blanks around it
    removed). Data lines before any event line, or whose text is not JSON,
    give no frame. Names are not checked.
    """
    marked = lines.select(
        "capture_id",
        "line_no",
        "received_at",
        "line",
        F.when(F.col("line").startswith(EVENT_PREFIX), F.btrim(F.substring("line", len(EVENT_PREFIX) + 1, 1 << 30), F.lit(BLANKS))).alias("_name"),
        count_segment("line_no", block).alias(_BLOCK),
    )
    named = forward_fill(marked, ["capture_id"], _BLOCK, ["line_no"], "_name", "event")
    payload = F.btrim(F.substring("line", len(DATA_PREFIX) + 1, 1 << 30), F.lit(BLANKS))
    return (
        named.where(F.col("line").startswith(DATA_PREFIX) & F.col("event").isNotNull())
        .select("capture_id", "line_no", "received_at", "event", payload.alias("data"))
        .where(one_json_value("data"))
    )


def one_json_value(text) -> F.Column:
    """True when the text is exactly one complete JSON value.

    Wrapped in brackets, such a text is a JSON array of length one; cut-off
    text, trailing junk and several values are not. Read as a member of an
    object, it must also pass the strict parser, which refuses single quotes
    and bare control characters.
    """
    text = F.col(text) if isinstance(text, str) else text
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, _c string", _STRICT)
    return F.coalesce(one & member["_c"].isNull(), F.lit(False))


def feed_volume(lines: DataFrame, block: int = LINES_PER_BLOCK) -> DataFrame:
    """Running count of characters received per capture, in line order.

    Every non-empty line counts its length in code points; line breaks are
    not part of a line.
    """
    sized = lines.select(
        "capture_id", "line_no", F.length("line").cast("long").alias("_chars"), count_segment("line_no", block).alias(_BLOCK)
    )
    total = running_total(sized, ["capture_id"], _BLOCK, ["line_no"], "_chars", "chars_received")
    return total.select("capture_id", "line_no", "chars_received")


def message_key(ts: str = "received_at"):
    """Message key: whole seconds since the epoch, rounded down, as text."""
    return F.unix_seconds(F.col(ts)).cast("string")


def envelope_json(event: str = "event", data: str = "data"):
    """``{"event": name, "data": value}`` with the data's JSON text nested as it is."""
    name = F.to_json(F.struct(F.col(event).alias("event")))
    return F.concat(F.substr(name, F.lit(1), F.length(name) - 1), F.lit(',"data":'), F.col(data), F.lit("}"))


def encode_frames(frames: DataFrame) -> DataFrame:
    """One keyed message per frame: ``(capture_id, line_no, key, value)``."""
    return frames.select("capture_id", "line_no", message_key().alias("key"), envelope_json().alias("value"))
