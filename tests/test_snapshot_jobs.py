import pytest

from transitpulse.plans import oracles, snapshots
from tests.compare import assert_same

JOBS = ["snapshot_distinct_rows", "distinct_trips", "snapshot_points", "snapshot_to_distance_index"]


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql(spark, sf_dir, job):
    df = getattr(snapshots, job)(spark, sf_dir)
    assert_same(df, sf_dir, oracles.sql(job))


@pytest.mark.parametrize("job", JOBS)
def test_odd_tables(spark, odd_dir, job):
    df = getattr(snapshots, job)(spark, odd_dir)
    assert_same(df, odd_dir, oracles.sql(job))
