"""Ordered operations within groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(group)`` puts a whole group in one task, so a
single busy trip or capture would hold its entire history in one sort. These
operators split every group into consecutive *segments* (a column that never
decreases along the order, such as a time bucket or a line-number block),
run the window inside each segment, and stitch the segment boundaries
together from a small per-segment summary. Results are exact for any segment
size; the size only sets how much work one task receives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(cols: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in cols]


def consecutive_pairs(
    rows: DataFrame,
    group_cols: Sequence[str],
    segment_col: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    prev_prefix: str = "prev_",
    copies: bool = False,
) -> DataFrame:
    """Pair every row with the row before it in its group.

    ``order_cols`` must be a total order within a group and ``segment_col``
    must not decrease along it. Returns one row per row that has a
    predecessor, with the row's columns and the predecessor's order and value
    columns prefixed by ``prev_prefix``. The first row of a group has no pair.

    Rows inside a segment are paired by ``lag``; the first row of a segment is
    paired with the last row of the previous non-empty segment, found by a
    window over a one-row-per-segment summary.

    With ``copies``, rows may come several times: those equal in all order
    columns count as one. They are neighbours in the order, so this takes no
    memory beyond that of the sort.
    """
    group_cols, order_cols, value_cols = list(group_cols), list(order_cols), list(value_cols)
    carried = order_cols + value_cols
    point = F.struct(*_names(carried))
    in_segment = Window.partitionBy(*group_cols, segment_col).orderBy(*order_cols)

    inner = rows.select(
        *_names(group_cols), F.col(segment_col), *_names(carried), F.lag(point).over(in_segment).alias("_prev")
    ).where(F.col("_prev").isNotNull())
    if copies:
        inner = inner.where(~F.struct(*_names(order_cols)).eqNullSafe(F.struct(*[F.col(f"_prev.{c}") for c in order_cols])))
    inner = inner.select(
        *_names(group_cols),
        *_names(carried),
        *[F.col(f"_prev.{c}").alias(prev_prefix + c) for c in carried],
    )

    order_key = F.struct(*_names(order_cols))
    summary = rows.groupBy(*group_cols, segment_col).agg(
        F.min_by(point, order_key).alias("_first"), F.max_by(point, order_key).alias("_last")
    )
    across = Window.partitionBy(*group_cols).orderBy(segment_col)
    boundary = (
        summary.select(*_names(group_cols), "_first", F.lag("_last").over(across).alias("_prev"))
        .where(F.col("_prev").isNotNull())
        .select(
            *_names(group_cols),
            *[F.col(f"_first.{c}").alias(c) for c in carried],
            *[F.col(f"_prev.{c}").alias(prev_prefix + c) for c in carried],
        )
    )
    return inner.unionByName(boundary)


def forward_fill(
    rows: DataFrame,
    group_cols: Sequence[str],
    segment_col: str,
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Carry the latest non-null ``value_col`` forward along the order.

    Adds ``out_col``: the last non-null value at or before each row in its
    group, or null when there is none yet.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    upto = (
        Window.partitionBy(*group_cols, segment_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = rows.withColumn("_own", F.last(value_col, ignorenulls=True).over(upto))

    order_key = F.struct(*_names(order_cols))
    before = (
        Window.partitionBy(*group_cols).orderBy(segment_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = (
        rows.groupBy(*group_cols, segment_col)
        .agg(F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), order_key)).alias("_seg_last"))
        .select(*group_cols, segment_col, F.last("_seg_last", ignorenulls=True).over(before).alias("_carry"))
    )
    return (
        filled.join(carry, [*group_cols, segment_col], "left")
        .withColumn(out_col, F.coalesce(F.col("_own"), F.col("_carry")))
        .drop("_own", "_carry")
    )


def number_runs(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str, out_col: str
) -> DataFrame:
    """Number the runs of consecutive rows with one ``value_col`` (null is a value) in each group, from 1."""
    order = Window.partitionBy(*group_cols).orderBy(*order_cols)
    value = F.struct(value_col)
    rows = rows.withColumn("_starts", (~value.eqNullSafe(F.lag(value).over(order))).cast("long"))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(out_col, F.sum("_starts").over(upto)).drop("_starts")


def running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    segment_col: str,
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Running sum of ``value_col`` along the order, up to and including each row."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    upto = (
        Window.partitionBy(*group_cols, segment_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = rows.withColumn("_own", F.sum(value_col).over(upto))
    before = (
        Window.partitionBy(*group_cols).orderBy(segment_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = (
        rows.groupBy(*group_cols, segment_col)
        .agg(F.sum(value_col).alias("_seg_total"))
        .select(
            *group_cols,
            segment_col,
            F.coalesce(F.sum("_seg_total").over(before), F.lit(0)).alias("_carry"),
        )
    )
    return (
        within.join(carry, [*group_cols, segment_col], "left")
        .withColumn(out_col, F.col("_own") + F.col("_carry"))
        .drop("_own", "_carry")
    )
