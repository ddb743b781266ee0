"""Distance examples worked by hand, and a brute-force comparison."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from transitpulse.operators import trips

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

CASES = [
    ([(0, 0), (0, 1)], 111.19),
    ([(0, 0), (0, 1), (0, 2)], 222.38),
    ([(0, 179.5), (0, -179.5)], 111.19),
    ([(0, 0), (0, 180)], 20015.09),
    ([(42.35, -71.06), (42.36, -71.06), (42.35, -71.06)], 2.22),
    ([(0, 0), (None, None), (0, 1)], 111.19),
    ([(42.35, -71.06), (42.35004, -71.06)], None),
    ([(42.35, -71.06)], None),
]


def _log(spark, points_by_trip, step=61):
    rows, seq = [], 0
    for trip, points in points_by_trip.items():
        for i, (lat, lon) in enumerate(points):
            ts = T0 + dt.timedelta(seconds=i * step)
            lat, lon = (None if lat is None else float(lat)), (None if lon is None else float(lon))
            rows.append((seq, ts, "update", trip, lat, lon, ts))
            seq += 1
    return spark.createDataFrame(
        rows, "seq long, timestamp timestamp, event string, trip string, latitude double, longitude double, updated_at timestamp"
    )


@pytest.mark.parametrize("seconds", [60, 300, 86400])
def test_worked_examples(spark, seconds):
    log = _log(spark, {f"T{i}": pts for i, (pts, _) in enumerate(CASES)})
    got = {r.trip: r.total_distance_km for r in trips.trip_distance(log, seconds).collect()}
    want = {f"T{i}": km for i, (_, km) in enumerate(CASES) if km is not None}
    assert got == want


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.atan2(math.sqrt(a), math.sqrt(max(1 - a, 0)))


def test_matches_brute_force_and_ignores_segments(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(3000):
        trip = "hot" if rng.random() < 0.4 else f"t{rng.randrange(40)}"
        ts = T0 + dt.timedelta(seconds=rng.randrange(0, 7200))
        lat, lon = rng.uniform(-60, 60), rng.uniform(-180, 180)
        if rng.random() < 0.05:
            lat = None
        rows.append((seq, ts, "update", trip, lat, lon, ts))
    # replayed copies and a removal that must be ignored
    rows += rows[:50] + [(9999, T0, "remove", "hot", 1.0, 1.0, T0)]
    log = spark.createDataFrame(
        rows, "seq long, timestamp timestamp, event string, trip string, latitude double, longitude double, updated_at timestamp"
    )
    brute = {}
    uniq = {r[0]: r for r in rows if r[2] != "remove" and r[4] is not None}
    by_trip = {}
    for r in uniq.values():
        by_trip.setdefault(r[3], []).append(r)
    for trip, pts in by_trip.items():
        pts.sort(key=lambda r: (r[6], r[0]))
        h = sum(int(np.rint(_haversine(a[4], a[5], b[4], b[5]) * 100)) for a, b in zip(pts, pts[1:]))
        if h:
            brute[trip] = h / 100
    for seconds in (7, 600, 100000):
        got = {r.trip: r.total_distance_km for r in trips.trip_distance(log, seconds).collect()}
        assert got == brute
        legs = trips.trip_legs(log, seconds)
        assert legs.count() == sum(len(p) - 1 for p in by_trip.values())
        traj = {r.trip: r for r in trips.trip_trajectories(log, seconds).collect()}
        assert [p.seq for p in traj["hot"].points] == [r[0] for r in sorted(by_trip["hot"], key=lambda r: (r[6], r[0]))]


def test_haversine_symmetric_and_bounded(spark):
    from transitpulse.functions.geo import haversine_km

    rng = random.Random(3)
    rows = [(rng.uniform(-90, 90), rng.uniform(-180, 180), rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(500)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).collect()
    assert all(abs(r.x - r.y) < 1e-9 and 0 <= r.x <= math.pi * 6371 + 1e-6 for r in out)
    nulls = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert nulls.select(haversine_km("a", "b", "c", "d")).first()[0] is None
