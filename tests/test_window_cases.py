"""Status windows and the closed-window report, worked by hand."""

import datetime as dt

import pytest

from transitpulse.operators import activity, trips

T0 = dt.datetime(2024, 1, 1, 0, 1, tzinfo=dt.timezone.utc)


def _sec(ts):
    """Seconds after T0; collected timestamps are naive UTC."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - T0).total_seconds()


def _rows(spark):
    rows = [(T0 + dt.timedelta(seconds=s), "STOPPED_AT") for s in (0, 14, 15)] + [(T0, None)]
    return spark.createDataFrame(rows, "timestamp timestamp, current_status string")


def test_sliding_counts(spark):
    got = {
        (r.id, _sec(r.window_start), (r.window_end - r.window_start).total_seconds()): r["count"]
        for r in activity.status_counts(_rows(spark)).collect()
    }
    assert got == {
        ("STOPPED_AT", -15, 30): 2,
        ("STOPPED_AT", 0, 30): 3,
        ("STOPPED_AT", 15, 30): 1,
        (None, -15, 30): 1,
        (None, 0, 30): 1,
    }
    assert sum(got.values()) == 2 * 4


@pytest.mark.parametrize("as_of,start", [(15, None), (30, -15), (31, 0), (600, 15)])
def test_latest_closed_window(spark, as_of, start):
    counts = activity.status_counts(_rows(spark))
    latest = activity.latest_closed_window(counts, T0 + dt.timedelta(seconds=as_of)).collect()
    starts = {_sec(r.window_start) for r in latest}
    assert starts == (set() if start is None else {start})
    if start is not None:
        via_prefilter = activity.status_counts_before(_rows(spark), T0 + dt.timedelta(seconds=as_of))
        assert {_sec(r.window_start) for r in activity.latest_closed_window(via_prefilter, T0 + dt.timedelta(seconds=as_of)).collect()} == {start}


@pytest.mark.parametrize("as_of,start", [(15, None), (30, -15), (31, 0), (600, 15)])
def test_newest_window_counts_only_its_rows(spark, as_of, start):
    log = _rows(spark).selectExpr("monotonically_increasing_id() AS seq", "'update' AS event", "*")
    got = activity.newest_window_counts(log.union(log), T0 + dt.timedelta(seconds=as_of)).collect()
    counts = activity.status_counts(_rows(spark)).collect()
    expected = {(r.id, r["count"]) for r in counts if start is not None and _sec(r.window_start) == start}
    assert {(r.id, r["count"]) for r in got} == expected
    assert {(_sec(r.window_start), _sec(r.window_end)) for r in got} == ({(start, start + 30)} if expected else set())


def test_rides_of_one_trip_stay_apart(spark):
    """Trip T runs on two days with two vehicles: four rides, each measured alone."""
    rows = []
    for day in (0, 1):
        for vehicle in ("v1", "v2"):
            for i in range(3):
                at = T0 + dt.timedelta(days=day, seconds=60 * i)
                rows.append((len(rows), "update", "T", vehicle, at, "STOPPED_AT", "S", 42.0 + i / 100, -71.0))
    log = spark.createDataFrame(
        rows, "seq long, event string, trip string, id string, updated_at timestamp, current_status string, stop string, latitude double, longitude double"
    )
    dwells = activity.stop_dwell_times(log).collect()
    assert sorted((r.id, r.service_date.day, r.dwell_s, r.n_obs) for r in dwells) == [
        ("v1", 1, 120.0, 3), ("v1", 2, 120.0, 3), ("v2", 1, 120.0, 3), ("v2", 2, 120.0, 3)
    ]
    assert {(r.n_legs, r.duration_s) for r in trips.trip_speed_profile(log).collect()} == {(2, 120.0)}


@pytest.mark.parametrize("seconds", [10, 60, 300])
def test_travel_time_between_stops(spark, seconds):
    steps = [(0, "A"), (20, "A"), (50, "B"), (90, "B"), (90 + 3601, "B"), (90 + 3700, "C")]
    rows = [(i, "update", "T", "v", T0 + dt.timedelta(seconds=s), stop) for i, (s, stop) in enumerate(steps)]
    log = spark.createDataFrame(rows, "seq long, event string, trip string, id string, updated_at timestamp, stop string")
    got = sorted(tuple(r) for r in activity.stop_travel_times(log.union(log), seconds).collect())
    assert got == [("A", "B", 0, 1, 70, 70), ("B", "C", 1, 1, 99, 99)]


@pytest.mark.parametrize("seconds", [1, 20, 3600])
def test_stop_dwell_runs(spark, seconds):
    steps = [("STOPPED_AT", "S1"), ("STOPPED_AT", "S1"), ("IN_TRANSIT_TO", "S2"), ("STOPPED_AT", "S1"),
             ("STOPPED_AT", "S2"), ("STOPPED_AT", None), ("STOPPED_AT", "S2")]
    rows = [(i, "update", "T", "v", T0 + dt.timedelta(seconds=10 * i), status, stop) for i, (status, stop) in enumerate(steps)]
    rows += [rows[0], (99, "remove", "T", "v", T0, "STOPPED_AT", "S9")]
    log = spark.createDataFrame(rows, "seq long, event string, trip string, id string, updated_at timestamp, current_status string, stop string")
    got = sorted((r.stop, _sec(r.arrived_at), r.dwell_s, r.n_obs) for r in activity.stop_dwell_times(log, seconds).collect())
    assert got == [("S1", 0, 10.0, 2), ("S1", 30, 0.0, 1), ("S2", 40, 0.0, 1), ("S2", 60, 0.0, 1)]
