"""Gradient-boosted trees with monotonic constraints, kept as flat numpy node arrays.

``fit`` trains on rows that fit in memory. ``fit_spread`` trains on any number of
rows where they are stored: tasks add up sums per column and bin, and only these
sums are collected. ``Trees.predict`` scores whole column batches inside Spark
tasks, one vectorised step per tree level.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNIT = 2.0**-20  # of the sums over tasks, so that their order does not matter


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node ``i`` has children ``2i+1`` (value <= threshold) and ``2i+2``."""

    feature: np.ndarray  # [tree, inner node]
    threshold: np.ndarray  # [tree, inner node]
    value: np.ndarray  # [tree, leaf]
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def _start(mean: float) -> float:
    """The score of every row before the first tree."""
    mean = float(np.clip(mean, 1e-3, 1 - 1e-3))
    return float(np.log(mean / (1 - mean)))


def _constant(depth: int, base: float) -> Trees:
    none = np.zeros((0, 2**depth - 1))
    return Trees(none.astype(np.int64), none, np.zeros((0, 2**depth)), base)


def _best_split(
    sums: Sequence[tuple[np.ndarray, np.ndarray]], g: float, h: float, low: float, high: float, monotone: Mapping[int, int], least: float
) -> tuple[int, int, float] | None:
    """Column, last bin on the left and middle of both values, from a node's sums of gradients and weights per column and bin."""
    best = (1e-6, None)
    for f, (bin_g, bin_h) in enumerate(sums):
        left_g, left_h = bin_g.cumsum()[:-1], bin_h.cumsum()[:-1]
        right_g, right_h = g - left_g, h - left_h
        a = np.clip(left_g / (left_h + least), low, high)
        b = np.clip(right_g / (right_h + least), low, high)
        gain = left_g**2 / (left_h + least) + right_g**2 / (right_h + least) - g**2 / (h + least)
        allowed = (left_h >= least) & (right_h >= least) & (monotone.get(f, 0) * (b - a) >= 0)
        gain = np.where(allowed, gain, 0)
        if gain.size and gain.max() > best[0]:
            i = int(gain.argmax())
            best = (gain[i], (f, i, (a[i] + b[i]) / 2))
    return best[1]


def _bounds(sign: int, low: float, middle: float, high: float) -> tuple[tuple[float, float], tuple[float, float]]:
    """Least and greatest value below the left and the right child."""
    return {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[sign]


def fit(
    x: np.ndarray,
    y: np.ndarray,
    monotone: Mapping[int, int] | None = None,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 32,
    least: float = 1.0,
) -> Trees:
    """Fit to labels 0 and 1. ``monotone`` maps a column to +1 (never falls) or -1 (never rises).

    Columns are cut at quantiles. A split on a constrained column must order
    its two values, and everything below each child stays on its side of their
    midpoint, so the whole model is monotonic in that column. With no rows or
    one label only, the model is a constant.
    """
    monotone = monotone or {}
    inner, leaves = 2**depth - 1, 2**depth
    base = _start(y.mean() if len(y) else 0.5)
    if not len(y) or y.min() == y.max():
        return _constant(depth, base)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
    score = np.full(len(y), base)
    model = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        value = np.zeros(leaves)
        work = [(0, np.arange(len(y)), -np.inf, np.inf)]
        while work:
            node, rows, low, high = work.pop()
            g, h = gradient[rows].sum(), weight[rows].sum()
            if node >= inner:
                value[node - inner] = rate * np.clip(g / (h + least), low, high)
                score[rows] += value[node - inner]
                continue
            sums = [[np.bincount(binned[rows, f], part[rows], len(c) + 1) for part in (gradient, weight)] for f, c in enumerate(cuts)]
            best = _best_split(sums, g, h, low, high, monotone, least)
            if best is None:  # every row goes left, down to one leaf
                work.append((2 * node + 1, rows, low, high))
                continue
            f, i, middle = best
            feature[node], threshold[node] = f, cuts[f][i]
            left, sign = binned[rows, f] <= i, monotone.get(f, 0)
            for child, side, (lo, hi) in zip((1, 2), (left, ~left), _bounds(sign, low, middle, high)):
                work.append((2 * node + child, rows[side], lo, hi))
        model.append((feature, threshold, value))
    return Trees(*(np.stack(part) for part in zip(*model)), base)


def _level_sums(block: tuple[np.ndarray, np.ndarray], done: Trees, feature: np.ndarray, last: np.ndarray, level: int, bins: int) -> np.ndarray:
    """[node of the level, column, bin, gradient or weight], in whole units, for a block of binned rows and their labels."""
    binned, y = block
    p = done.predict(binned)
    parts = [np.rint(part / _UNIT) for part in (y - p, p * (1 - p))]
    node, rows = np.zeros(len(y), dtype=np.int64), np.arange(len(y))
    for _ in range(level):
        node = 2 * node + 1 + (binned[rows, feature[node]] > last[node])
    nodes, columns = 2**level, binned.shape[1]
    place = (node - (nodes - 1)) * bins
    sums = [[np.bincount(place + binned[:, f], part, nodes * bins).reshape(nodes, bins) for part in parts] for f in range(columns)]
    return np.array(sums).transpose(2, 0, 3, 1)


def fit_spread(
    rows: DataFrame,
    columns: Sequence[str],
    label: str,
    monotone: Mapping[int, int] | None = None,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 32,
    least: float = 1.0,
) -> Trees:
    """``fit`` to all ``rows``, which should be stored, without collecting them.

    Tasks keep the bins of their rows, a byte per value. For each level of each tree
    they return sums per node, column and bin, whose size does not depend on the rows.
    """
    monotone = monotone or {}
    inner, leaves = 2**depth - 1, 2**depth
    shares = np.linspace(0, 1, bins + 1)[1:-1].tolist()
    found = rows.agg(F.avg(label), F.min(label), F.max(label), *[F.percentile_approx(c, shares) for c in columns]).first()
    mean, lowest, highest, *quantiles = found
    base = _start(0.5 if mean is None else mean)
    if lowest == highest:
        return _constant(depth, base)
    cuts = [np.unique(q) for q in quantiles]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            binned = [np.searchsorted(c, batch[name].to_numpy(), side="left") for c, name in zip(cuts, columns)]
            held = [np.stack(binned, axis=1).astype(np.uint8).tobytes(), batch[label].to_numpy().astype(np.uint8).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary()) for part in held], ["x", "y"])

    def sums_of(*state) -> np.ndarray:
        """``_level_sums`` of all blocks; every task returns the sum of its own."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2 ** state[-2], len(cuts), bins, 2))
            for batch in batches:
                for held in zip(batch["x"], batch["y"]):
                    x, y = (np.frombuffer(part.as_buffer(), dtype=np.uint8) for part in held)
                    total += _level_sums((x.reshape(-1, len(cuts)), y), *state)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

        # Not as an RDD, whose own Python workers would stay in memory beside those of other steps.
        parts = blocks.mapInArrow(run, "sums binary").collect()
        return sum(np.frombuffer(part.sums) for part in parts).reshape(-1, len(cuts), bins, 2) * _UNIT

    few = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    blocks = few.select(*columns, label).mapInArrow(pack, "x binary, y binary").persist(StorageLevel.MEMORY_AND_DISK)
    binned = _constant(depth, base)  # the model so far, with bins as thresholds
    for _ in range(trees):
        feature, last, value = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf), np.zeros(leaves)
        bounds, totals = {0: (-np.inf, np.inf)}, {}
        for level in range(depth):
            sums = sums_of(binned, feature, last, level, bins)
            for node, own in enumerate(sums, 2**level - 1):
                low, high = bounds[node]
                g, h = own[0].sum(axis=0)
                best = _best_split([(s[: len(c) + 1, 0], s[: len(c) + 1, 1]) for s, c in zip(own, cuts)], g, h, low, high, monotone, least)
                if best is None:  # every row goes left
                    bounds[2 * node + 1] = bounds[2 * node + 2] = low, high
                    totals[2 * node + 1], totals[2 * node + 2] = (g, h), (0.0, 0.0)
                    continue
                f, i, middle = best
                feature[node], last[node] = f, i
                left = own[f, : i + 1].sum(axis=0)
                totals[2 * node + 1], totals[2 * node + 2] = left, (g - left[0], h - left[1])
                bounds[2 * node + 1], bounds[2 * node + 2] = _bounds(monotone.get(f, 0), low, middle, high)
        for leaf in range(leaves):
            (g, h), (low, high) = totals[inner + leaf], bounds[inner + leaf]
            value[leaf] = rate * np.clip(g / (h + least), low, high)
        grown = [np.vstack([old, new]) for old, new in zip((binned.feature, binned.threshold, binned.value), (feature, last, value))]
        binned = Trees(*grown, base)
    blocks.unpersist()
    threshold = [[cuts[f][int(i)] if np.isfinite(i) else np.inf for f, i in zip(*tree)] for tree in zip(binned.feature, binned.threshold)]
    return Trees(binned.feature, np.array(threshold), binned.value, base)
