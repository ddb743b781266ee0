"""Odd message and line texts (all made up here) give a row or nothing, never an error."""

import datetime as dt

import pytest
from pyspark.sql import Row

from transitpulse import schemas
from transitpulse.operators import decode, feed
from transitpulse.plans import captures
from transitpulse.sources.snapshots import read_position_counts, write_position_counts

AT = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("text, frames", [
    ('{"id":"a","id":"b"}', 1), ("{'id':'a'}", 0), ('{"id":"a\tb"}', 0), ("1], [2", 0), ('{"id":"a"}]', 0), ('  {"id":"a"} ', 1), ("7", 1),
])
def test_captured_line_gives_a_frame_or_nothing(spark, text, frames):
    lines = spark.createDataFrame([("c", 1, AT, "event:\tupdate "), ("c", 2, AT, f"data:{text}")], schemas.SSE_LINES)
    found = feed.assemble_frames(lines)
    assert [r.event for r in found.collect()] == ["update"] * frames
    assert feed.encode_frames(found).count() == frames
    captures.decode_frames(found).collect()


def _decode(spark, *values):
    rows = [(None, v.encode(), "t", 0, i, AT, 0) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, schemas.FEED_MESSAGES)
    positions = {r.offset: r for r in decode.decode_positions(records, ["offset"]).collect()}
    return positions, {r.offset for r in decode.reject_reasons(records, ["offset"]).collect()}


def test_values_of_the_wrong_kind_are_null(spark):
    message = '{"event":"update","data":{"id":%s,"type":"vehicle","attributes":{"label":%s,"updated_at":%s}}}'
    found, rejects = _decode(
        spark,
        message % ("7", "1001", "1700000000"),
        message % ('"v"', '{"a":1}', '"2024"'),
        message % ('"v"', '"1001"', '"2026-03-02T01:00:00-05:00"'),
    )
    assert not rejects
    assert (found[0].id, found[0].label, found[0].updated_at, found[0].type) == (None, None, None, "vehicle")
    assert (found[1].id, found[1].label, found[1].updated_at) == ("v", None, None)
    assert (found[2].label, found[2].updated_at is not None) == ("1001", True)


def test_no_record_is_both_decoded_and_rejected(spark):
    good = '{"event":"update","data":{"id":"a"}}'
    found, rejects = _decode(spark, good, good + " junk", good.replace('"', "'"), '{"event":"update","data":{"id":"a","id":"b"}}')
    assert set(found) == {0, 3} and rejects == {1, 2}


def test_count_snapshot_keeps_every_text(spark, tmp_path):
    rows = [Row(trip=t, longitude=1.5, latitude=None, count=3) for t in ("a\nb", "", None, 'q"q', " x ")]
    counts = spark.createDataFrame(rows, schemas.POSITION_COUNTS_CSV)
    write_position_counts(counts, f"{tmp_path}/snapshot")
    assert {r.trip for r in read_position_counts(spark, f"{tmp_path}/snapshot").collect()} == {r.trip for r in rows}
