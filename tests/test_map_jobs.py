"""Lines, zones, journeys and presence against plain versions."""

import heapq
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitpulse.operators import bunching, journeys, quality, simplify, zones
from transitpulse.plans import oracles, positions
from transitpulse.session import new_run_dir
from tests.compare import duck


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _clean(folder, columns, condition="true"):
    sql = f"""WITH q AS ({oracles.sql("position_quality")})
        SELECT DISTINCT {", ".join(f"l.{c}" for c in columns)}, epoch_us(l.updated_at) AS t FROM position_log l JOIN q USING (seq)
        WHERE q.reason IS NULL AND l.updated_at IS NOT NULL AND {condition}"""
    return duck(folder, sql)[1]


def _keep(points, tolerance=10):
    """Indices of kept points by the definition, for one line of (latitude, longitude)."""
    def off(p, a, b):
        flat = lambda q: (6371000 * (math.radians(q[1]) - math.radians(a[1])) * math.cos(math.radians(a[0])), 6371000 * (math.radians(q[0]) - math.radians(a[0])))
        (x, y), (bx, by) = flat(p), flat(b)
        share = min(1, max(0, (x * bx + y * by) / (bx * bx + by * by))) if bx or by else 0
        return math.hypot(x - share * bx, y - share * by)

    kept, parts = {0, len(points) - 1}, [(0, len(points) - 1)]
    while parts:
        i, j = parts.pop()
        far = max(range(i + 1, j), key=lambda k: (off(points[k], points[i], points[j]), -k), default=None)
        if far is not None and off(points[far], points[i], points[j]) > tolerance:
            kept.add(far)
            parts += [(i, far), (far, j)]
    return kept


def test_simplified_lines(spark, folder):
    lines = defaultdict(list)
    for r in _clean(folder, ["trip", "id", "seq", "latitude", "longitude"], "l.trip IS NOT NULL AND l.id IS NOT NULL"):
        lines[r["trip"], r["id"], r["t"] // 86_400_000_000].append((r["t"], r["seq"], r["latitude"], r["longitude"]))
    expected = set()
    for points in lines.values():
        points.sort()
        expected |= {points[i][1] for i in _keep([p[2:] for p in points])}
    found = positions.trip_lines_simplified(spark, folder)
    assert found.columns == ["trip", "id", "service_date", "seq", "updated_at", "latitude", "longitude"]
    seqs = [r.seq for r in found.collect()]
    assert len(seqs) == len(set(seqs)) and set(seqs) == expected


def test_long_lines_are_split_without_a_trace(spark):
    rng = np.random.default_rng(4)
    steps = np.repeat(rng.normal(0, 2e-4, (150, 2)), 4, axis=0).cumsum(axis=0)
    rows = [("t", "v", i, float(a), float(b)) for i, (a, b) in enumerate(steps)] + [("t", "still", 1000 + i, 1.0, 1.0) for i in range(300)]
    points = spark.createDataFrame(rows, "trip string, id string, seq long, latitude double, longitude double")
    points = points.withColumn("updated_at", F.timestamp_seconds("seq"))
    kept = lambda most: {r.seq for r in simplify.simplified_lines(points, ["trip", "id"], new_run_dir(spark, "lines"), most=most).collect()}
    assert kept(40) == kept(100_000) == _keep([r[3:] for r in rows[:600]]) | {1000, 1299}


def test_more_points_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 100)
    points = spark.range(5000).select((F.col("id") % 200).alias("line"), F.col("id").alias("seq"), F.timestamp_seconds("id").alias("updated_at"))
    points = points.withColumns({"latitude": F.lit(1.0), "longitude": F.lit(1.0)})
    found = simplify.simplified_lines(points, ["line"], new_run_dir(spark, "lines"))
    assert found.rdd.getNumPartitions() == 51 and found.count() == 400


def _zones(rows):
    """Zones by comparing all fixes of a day."""
    found = []
    days = defaultdict(list)
    for r in rows:
        days[r["t"] // 86_400_000_000].append(r)
    for day, fixes in days.items():
        phi, lam = (np.radians([r[c] for r in fixes]) for c in ("latitude", "longitude"))
        a = np.sin((phi[:, None] - phi) / 2) ** 2 + np.cos(phi[:, None]) * np.cos(phi) * np.sin((lam[:, None] - lam) / 2) ** 2
        near = 2 * 6371 * np.arctan2(np.sqrt(a), np.sqrt(1 - a)) <= 0.1
        dense, left = near.sum(axis=1) >= 5, set()
        left = set(np.flatnonzero(dense).tolist())
        while left:
            zone, edge = set(), [left.pop()]
            while edge:
                i = edge.pop()
                zone.add(i)
                new = left & set(np.flatnonzero(near[i]).tolist())
                left -= new
                edge += new
            members = [fixes[i] for i in np.flatnonzero(near[sorted(zone)].any(axis=0))]
            box = [f(r[c] for r in members) for c, f in (("latitude", min), ("latitude", max), ("longitude", min), ("longitude", max))]
            ids = {r["id"] for r in members if r["id"] is not None}
            found.append((day, min(fixes[i]["seq"] for i in zone), len(members), len(ids), *box))
    return sorted(found)


def test_slow_zones(spark, folder):
    expected = _zones(_clean(folder, ["seq", "id", "latitude", "longitude"], "l.speed <= 1"))
    found = positions.slow_zones(spark, folder).withColumn("service_date", F.unix_date("service_date"))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 20


def test_zones_of_scattered_and_crowded_fixes(spark):
    """Made-up fixes: chains at about the distance that still counts as near, beside crowded places."""
    rng = np.random.default_rng(5)
    spots = [rng.normal((42 + x / 500, -71), s, (n, 2)) for x, (n, s) in enumerate([(200, 1e-4), (300, 8e-4), (150, 2e-3), (4, 1e-4), (400, 1e-3)])]
    spots.append(np.stack([43 + np.arange(60) * 0.000225, np.full(60, -71.0)], axis=1))
    rows = [dict(seq=i, id=f"v{i % 7}", latitude=float(a), longitude=float(b), t=0) for i, (a, b) in enumerate(np.concatenate(spots))]
    fixes = spark.createDataFrame([(r["seq"], r["id"], r["latitude"], r["longitude"]) for r in rows], "seq long, id string, latitude double, longitude double")
    found = zones.slow_zones(fixes.withColumn("service_date", F.date_from_unix_date(F.lit(0))), new_run_dir(spark, "zones"))
    assert sorted(map(tuple, found.withColumn("service_date", F.unix_date("service_date")).collect())) == _zones(rows)


def test_journeys_match_dijkstra(spark, folder):
    hops = f"""WITH h AS ({oracles.sql("stop_travel_times").rpartition("SELECT from_stop, to_stop, hour, count(*)")[0]} SELECT * FROM hops WHERE to_stop IS NOT NULL)
        SELECT from_stop, to_stop, list_sort(list(s))[(count(*) + 1) // 2] AS s FROM h GROUP BY ALL"""
    links = defaultdict(list)
    for r in duck(folder, hops)[1]:
        links[r["from_stop"]].append((r["s"], r["to_stop"]))
    expected = {}
    for start in list(links):
        queue, done = [(0, 0, start)], {}
        while queue:
            seconds, n, stop = heapq.heappop(queue)
            if stop not in done:
                done[stop] = (seconds, n)
                for s, onward in links.get(stop, ()):
                    heapq.heappush(queue, (seconds + s, n + 1, onward))
        expected |= {(start, stop): best for stop, best in done.items() if stop != start}
    found = {(r.from_stop, r.to_stop): (r.seconds, r.links) for r in positions.stop_journey_times(spark, folder).collect()}
    assert found == expected and max(n for _, n in found.values()) > 3


def test_journeys_of_a_small_network(spark):
    rows = [("A", "B", 60), ("B", "C", 60), ("A", "C", 150), ("C", "D", 0), ("A", "D", 120), ("E", "E", 5)]
    found = journeys.quickest_journeys(spark.createDataFrame(rows, "from_stop string, to_stop string, seconds long"), new_run_dir(spark, "journeys"))
    assert {tuple(r) for r in found.collect()} == {
        ("A", "B", 60, 1), ("A", "C", 120, 2), ("A", "D", 120, 1), ("B", "C", 60, 1), ("B", "D", 60, 2), ("C", "D", 0, 1),
    }


def test_active_vehicles_are_nearly_exact(spark, folder):
    sql = """WITH r AS (SELECT route, id, make_timestamp(epoch_us("timestamp")) AS t FROM position_log WHERE event <> 'remove' AND id IS NOT NULL)
        SELECT route, span, epoch_us(date_trunc(span, t)) AS s, count(DISTINCT id) AS n
        FROM r, (VALUES ('hour'), ('day'), ('week'), ('month')) AS spans(span) GROUP BY ALL"""
    expected = {(r["route"], r["span"], r["s"]): r["n"] for r in duck(folder, sql)[1]}
    rows = positions.route_active_vehicles(spark, folder).withColumn("span_start", F.unix_micros("span_start")).collect()
    found = {(r.route, r.span, r.span_start): r.vehicles for r in rows}
    assert len(rows) == len(found) and found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in expected.items())


def test_arrival_forecast_beats_the_median(spark, folder):
    base = oracles.sql("stop_travel_times").rpartition("SELECT from_stop, to_stop, hour, count(*)")[0]
    base = base.replace("SELECT stop AS from_stop,", "SELECT id, trip, passed, lead(passed) OVER w AS reached, stop AS from_stop,")
    start = "epoch_us(TIMESTAMPTZ '2026-03-23 00:00:00+00')"
    rows = duck(folder, f"{base} SELECT * FROM hops WHERE to_stop IS NOT NULL AND passed >= {start}")[1]
    early = duck(folder, f"{base} SELECT from_stop, to_stop, s FROM hops WHERE to_stop IS NOT NULL AND reached < {start}")[1]
    times = defaultdict(list)
    for r in early:
        times[r["from_stop"], r["to_stop"]].append(r["s"])
        times[None].append(r["s"])
    median = {k: sorted(v)[(len(v) - 1) // 2] for k, v in times.items()}
    found = positions.stop_arrival_forecast(spark, folder).withColumn("passed_at", F.unix_micros("passed_at")).collect()
    key = lambda *r: tuple(r)
    assert sorted(key(r.id, r.trip, r.from_stop, r.to_stop, r.passed_at, r.actual_s) for r in found) == sorted(
        key(r["id"], r["trip"], r["from_stop"], r["to_stop"], r["passed"], r["s"]) for r in rows
    )
    assert len({r.seq for r in found}) == len(found) > 100 and all(0 <= r.predicted_s < math.inf for r in found)
    plain = sum(abs(median.get((r.from_stop, r.to_stop), median[None]) - r.actual_s) for r in found)
    assert sum(abs(r.predicted_s - r.actual_s) for r in found) <= 0.75 * plain


def test_copies_for_neighbouring_cubes_are_not_broadcast(spark):
    rows = spark.range(20).selectExpr("id AS site", "id AS x", "id AS y", "id AS z", "42D AS latitude", "-71D AS longitude")
    near = zones._near(zones._around(rows, 1), rows, 0.1, "x", "y", "z")
    assert "Broadcast" not in near._jdf.queryExecution().toString() and near.count() == 20 + 2 * 19


def test_few_fixes_are_copied_to_neighbouring_cubes(spark):
    fixes = spark.range(1000).selectExpr("id * 0.1D AS km")
    places = {axis: F.col("km") for axis in "xyz"}
    near = bunching._cubes_in_reach(fixes, places, bunching._CUBE * 0.5, 0.5)
    assert 1000 < near.count() < 5000
