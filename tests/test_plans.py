"""Plan checks: no Python evaluation and no window over a single partition."""

import io
import re
from contextlib import redirect_stdout

import pytest

from transitpulse.operators import quality, tiles, trips
from transitpulse.plans import captures, positions
from transitpulse.sources import tables


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_scan_prunes_columns_and_pushes_filters(spark, sf_dir):
    plan = _plan(positions.trip_distance_by_day(spark, sf_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(event), Not(EqualTo(event,remove))" in scan
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "label" not in read and "bearing" not in read


POINT_JOBS = {
    "position_quality": quality.check_fixes,
    "map_tiles": lambda log: tiles.map_tiles(quality.clean_fixes(log, "seq", "id", "latitude", "longitude")),
    "trip_lines_simplified": lambda log: quality.clean_fixes(log, "trip", "id", "seq", "updated_at", "latitude", "longitude"),
    "trip_distance_by_day": trips.trip_distance_by_day,
    "trip_legs": trips.trip_legs,
    "trip_speed_profile": trips.trip_speed_profile,
    "trip_distance": trips.trip_distance,
}


@pytest.mark.parametrize("name", POINT_JOBS)
def test_no_task_holds_all_its_points_in_a_hash_table(spark, sf_dir, name):
    plan = _plan(POINT_JOBS[name](tables.position_log(spark, sf_dir)))
    assert "Window [" in plan and not re.search(r"HashAggregate\(keys=\[[^\]]*_segment", plan)


@pytest.mark.parametrize("name", ["position_quality", "trip_lines_simplified"])
def test_longer_histories_take_more_tasks(spark, sf_dir, name, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 500, raising=False)
    log = tables.position_log(spark, sf_dir)
    assert POINT_JOBS[name](log).rdd.getNumPartitions() > log.count() // 500 > 20
