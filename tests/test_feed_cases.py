"""Hand-worked feed-line cases; the capture is made up for the test."""

import datetime as dt
import json

import pytest

from transitpulse.operators import feed

LINES = [
    'data: {"id":"z"}',
    "event: update",
    'data: {"id":"a"}',
    "",
    ": keep-alive",
    'data:{"id":"b"}',
    "event:  remove ",
    'data: {"id":"a","type":"vehicle"}',
    "data: {oops",
    'data: {"id":"été"}',
    'data: {"id":"c"} trailing',
    'data: {"id":"d"}}',
    "data: 1, 2",
    "data:",
]


def _lines(spark, captures=("c1",)):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (c, i + 1, t0 + dt.timedelta(seconds=i, microseconds=999_999), line)
        for c in captures
        for i, line in enumerate(LINES)
    ]
    return spark.createDataFrame(rows, "capture_id string, line_no long, received_at timestamp, line string")


@pytest.mark.parametrize("block", [1, 2, 3, 1000])
def test_frames(spark, block):
    frames = feed.assemble_frames(_lines(spark, ("c1", "c2")), block).where("capture_id = 'c1'").orderBy("line_no").collect()
    assert [(r.line_no, r.event) for r in frames] == [(3, "update"), (6, "update"), (8, "remove"), (10, "remove")]
    assert json.loads(frames[1].data) == {"id": "b"}


@pytest.mark.parametrize("block", [1, 2, 4, 1000])
def test_volume(spark, block):
    vol = feed.feed_volume(_lines(spark, ("c1", "c2")), block).where("capture_id = 'c2'").orderBy("line_no").collect()
    expected, total = [], 0
    for line in LINES:
        total += len(line)
        expected.append(total)
    assert [r.chars_received for r in vol] == expected


def test_messages(spark):
    msgs = feed.encode_frames(feed.assemble_frames(_lines(spark))).orderBy("line_no").collect()
    assert msgs[0].key == "1704067202"
    assert json.loads(msgs[0].value) == {"event": "update", "data": {"id": "a"}}
    assert json.loads(msgs[-1].value) == {"event": "remove", "data": {"id": "été"}}
