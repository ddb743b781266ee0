"""Random captures give the frames and volumes the line rules say.

All lines are made up by the generator for the test.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from transitpulse.operators import feed

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

json_values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-99, 99), st.text(max_size=4)),
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=3), inner, max_size=3)),
    max_leaves=6,
)
lines = st.one_of(
    st.builds(lambda n, pad: f"event:{pad}{n}{pad}", st.sampled_from(["update", "reset", "remove", "x y"]), st.sampled_from(["", " ", "  "])),
    st.builds(lambda v, pad: f"data:{pad}{json.dumps(v)}", json_values, st.sampled_from(["", " ", "\t"])),
    st.builds(lambda v: f"data: {json.dumps(v)[:-1]}", json_values.filter(lambda v: len(json.dumps(v)) > 1)),
    st.builds(lambda v: f"data: {json.dumps(v)} junk", json_values),
    st.sampled_from(["", ": keep-alive", "retry: 10", "data:", "data: NaN", "data: 1, 2", "id: 7"]),
)
captures = st.lists(st.tuples(st.sampled_from(["c1", "c2"]), lines), max_size=30)


def _one_value(text):
    try:
        json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        return True
    except ValueError:
        return False


def _expected(rows):
    frames, volume, names, totals = set(), set(), {}, {}
    for line_no, (cid, line) in enumerate(rows, start=1):
        totals[cid] = totals.get(cid, 0) + len(line)
        volume.add((cid, line_no, totals[cid]))
        if line.startswith("event:"):
            names[cid] = line[6:].strip(" ")
        elif line.startswith("data:") and cid in names:
            rest = line[5:].lstrip(" ")
            if _one_value(rest):
                frames.add((cid, line_no, names[cid], json.dumps(json.loads(rest), sort_keys=True)))
    return frames, volume


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=captures, block=st.integers(1, 5))
def test_frames_and_volume_follow_the_rules(spark, rows, block):
    data = [(cid, i, T0 + dt.timedelta(seconds=i), line) for i, (cid, line) in enumerate(rows, start=1)]
    df = spark.createDataFrame(data, "capture_id string, line_no long, received_at timestamp, line string")
    frames_want, volume_want = _expected(rows)
    got = {
        (r.capture_id, r.line_no, r.event, json.dumps(json.loads(r.data), sort_keys=True))
        for r in feed.assemble_frames(df, block).collect()
    }
    assert got == frames_want
    assert {(r.capture_id, r.line_no, r.chars_received) for r in feed.feed_volume(df, block).collect()} == volume_want
