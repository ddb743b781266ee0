"""Numbers as text in count snapshots."""

import pytest

from transitpulse.operators.snapshots import decimal_or_null
from transitpulse.session import new_run_dir
from transitpulse.sources.snapshots import newest_position_counts, replace_position_counts

CASES = [
    (" 1.5 ", 1.5),
    ("-71.06", -71.06),
    ("+.5", 0.5),
    ("5.", 5.0),
    ("-3e-2", -0.03),
    ("1E3", 1000.0),
    ("n/a", None),
    ("NaN", None),
    ("Infinity", None),
    ("1e400", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("1.2.3", None),
    ("0x10", None),
]


@pytest.mark.parametrize("text,value", CASES)
def test_decimal_text(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(decimal_or_null("t")).first()[0] == value


def test_a_new_snapshot_replaces_the_old_one(spark):
    folder, schema = new_run_dir(spark, "replaced"), "trip string, longitude double, latitude double, count long"
    for rows in ([("a", 1.0, 2.0, 3), ("b", 1.0, 2.0, 3)], [("a", 1.0, 2.0, 4)], []):
        replace_position_counts(spark.createDataFrame(rows, schema), folder)
        assert sorted(r.trip for r in newest_position_counts(spark, folder).collect()) == [r[0] for r in rows]
