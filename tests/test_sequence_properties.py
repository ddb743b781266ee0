"""Segmented ordered operations equal the plain per-group computation."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitpulse.operators.sequence import consecutive_pairs, forward_fill, running_total

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "hot"]),
        st.one_of(st.none(), st.integers(-5, 5)),
    ),
    min_size=0,
    max_size=40,
)


def _frame(spark, rows, block):
    data = [(g, i, v, i // block) for i, (g, v) in enumerate(rows)]
    return spark.createDataFrame(data, "g string, o long, v int, seg long")


def _expected(rows):
    by_group = {}
    for i, (g, v) in enumerate(rows):
        by_group.setdefault(g, []).append((i, v))
    pairs, filled, totals = set(), set(), set()
    for g, items in by_group.items():
        last, total = None, 0
        for k, (i, v) in enumerate(items):
            if k:
                prev_i, prev_v = items[k - 1]
                pairs.add((g, i, v, prev_i, prev_v))
            if v is not None:
                last = v
                total += v
            filled.add((g, i, last))
            totals.add((g, i, total))
    return pairs, filled, totals


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, block=st.integers(1, 7))
def test_segmented_operations_match_plain_ones(spark, rows, block):
    df = _frame(spark, rows, block)
    pairs_want, filled_want, totals_want = _expected(rows)

    pairs = consecutive_pairs(df, ["g"], "seg", ["o"], ["v"])
    assert {(r.g, r.o, r.v, r.prev_o, r.prev_v) for r in pairs.collect()} == pairs_want

    filled = forward_fill(df, ["g"], "seg", ["o"], "v", "out")
    assert {(r.g, r.o, r.out) for r in filled.collect()} == filled_want

    summed = running_total(df.withColumn("v", F.coalesce("v", F.lit(0))), ["g"], "seg", ["o"], "v", "out")
    assert {(r.g, r.o, r.out) for r in summed.collect()} == totals_want


def test_copies_of_a_row_count_once(spark):
    rows = [("a", i // 3, i, i * i) for i in range(8)]
    df = spark.createDataFrame(rows * 3, "g string, seg int, o int, v int")
    pairs = consecutive_pairs(df, ["g"], "seg", ["o"], ["v"], copies=True)
    assert sorted((r.prev_o, r.o, r.prev_v) for r in pairs.collect()) == [(i - 1, i, (i - 1) ** 2) for i in range(1, 8)]
