"""Hand-made cases: vehicles in service, bunched vehicles, and hours of the feed."""

import datetime as dt
import json

from transitpulse import schemas
from transitpulse.operators.bunching import route_bunching
from transitpulse.operators.feed import assemble_frames
from transitpulse.operators.fleet import fleet_state
from transitpulse.operators.health import feed_health
from transitpulse.plans.captures import decode_frames

START = dt.datetime(2026, 3, 1, 8, tzinfo=dt.timezone.utc)


def in_service(spark, *events):
    """Vehicle ids and labels after the given (event, data) pairs, made up for the test."""
    lines = [line for event, data in events for line in (f"event: {event}", f"data: {json.dumps(data)}")]
    rows = [("c", i + 1, START, line) for i, line in enumerate(lines)]
    frames = assemble_frames(spark.createDataFrame(rows, schemas.SSE_LINES))
    return {r.id: r.label for r in fleet_state(decode_frames(frames), frames).collect()}


def bus(name, label=None):
    return {"id": name, "attributes": {"label": label}}


def test_updates_replace_and_removals_take_out(spark):
    assert in_service(spark, ("update", bus("a", "1")), ("update", bus("a"))) == {"a": None}
    assert in_service(spark, ("reset", [bus("a"), bus("b")]), ("remove", bus("a"))) == {"b": None}
    assert in_service(spark, ("remove", bus("a")), ("update", bus("a", "2"))) == {"a": "2"}
    assert in_service(spark, ("reset", [bus("a", "1"), bus("a", "2")])) == {"a": "2"}


def test_resets_replace_the_fleet(spark):
    assert in_service(spark, ("update", bus("a")), ("reset", [bus("b")])) == {"b": None}
    assert in_service(spark, ("update", bus("a")), ("reset", [])) == {}
    assert in_service(spark, ("update", bus("a")), ("reset", "text")) == {"a": None}
    assert in_service(spark, ("update", bus("a")), ("other", [])) == {"a": None}


def test_bunching_episodes(spark):
    def fix(seq, vehicle, minute, lat, lon, route="1"):
        at = START + dt.timedelta(minutes=minute)
        return {"seq": seq, "event": "update", "id": vehicle, "route": route, "updated_at": at, "latitude": lat, "longitude": lon}

    rows = [fix(m, "a", m, 42.0, 180.0) for m in range(5)]
    rows += [fix(10 + m, "b", m, 42.0, -179.998) for m in (0, 1, 3)]  # 0.17 km off, across the date line
    rows += [fix(20, "b", 4, 42.1, 180.0), fix(30, "c", 0, 42.0, 180.0, "2")]
    found = route_bunching(spark.createDataFrame(rows + rows[:2], schemas.POSITION_LOG)).collect()
    episodes = sorted((r.id_a, r.id_b, r.minutes, r.min_distance_km) for r in found)
    assert episodes == [("a", "b", 1, 0.17), ("a", "b", 2, 0.17)]


def test_silent_hours_are_listed(spark):
    hours = [START, START + dt.timedelta(hours=2)]
    records = spark.createDataFrame([(t,) for t in hours], "timestamp timestamp")
    seen = [(hours[0], "update", "a", hours[0] - dt.timedelta(milliseconds=ms)) for ms in (-5, 10, 20, 400)]
    positions = spark.createDataFrame(seen, "timestamp timestamp, event string, id string, updated_at timestamp")
    found = [tuple(r)[1:] for r in feed_health(records, records.limit(0), positions).orderBy("hour").collect()]
    assert found == [(1, 0, 4, 1, 10, 400), (0, 0, 0, 0, None, None), (1, 0, 0, 0, None, None)]
