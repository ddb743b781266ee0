"""Sinks replace on rerun instead of appending."""

import tempfile

from transitpulse import schemas
from transitpulse.sources.snapshots import read_position_counts, write_position_counts


def _counts(spark):
    rows = [("T 1 ", -71.06, 42.35, 3), (None, None, None, 2), ("", 0.0, 0.0, 1), ("Nº 7", 1e-7, -89.999999, 5)]
    return spark.createDataFrame(rows, schemas.POSITION_COUNTS_CSV)


def test_snapshot_rewrite_replaces(spark):
    path = tempfile.mkdtemp(prefix="snap-") + "/s"
    counts = _counts(spark)
    write_position_counts(counts, path)
    write_position_counts(counts, path)
    back = read_position_counts(spark, path)
    got = sorted(back.collect(), key=str)
    assert len(got) == 4
    # text, blanks and doubles survive, and an empty trip stays apart from a null one
    assert sorted(str(r.trip) for r in got) == ["", "None", "Nº 7", "T 1 "]
    assert {(r.longitude, r.latitude) for r in got} == {(-71.06, 42.35), (None, None), (0.0, 0.0), (1e-7, -89.999999)}
