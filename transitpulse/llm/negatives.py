"""Hard negatives for contrastive training, mined with bounds along a spanning tree of the anchors.

Vectors are rounded down to whole steps, so scores are exact integer inner
products and ties are real. For every anchor, the best rows of its own label are
its positives. For every positive, the best rows of other labels whose score lies
in a window below the positive's are its hard negatives: close enough to teach
something, not so close that they may be positives without the label.

Anchors are dealt into blocks of similar vectors, and each block gets a spanning
tree of short edges. All rows are then scored against the root of a block. By
Cauchy and Schwarz, a row's score with a child differs from that with its parent by
at most the length of the edge times the length of the row's vector. Rows whose
bounds miss every window of the child, or stay under what it has already found, are
passed over; the others are scored exactly, and pass their scores on. The nearer the
anchors, the more is saved; among unrelated vectors nearly all rows are scored.

Work is dealt out as a grid of anchor groups and slices of rows. A task holds the
trees of one group, streams its rows past them and emits its best few per window,
which are merged. Every anchor meets every row.

Defined results: rows without id, label or vector, or with a null or non-finite
component, take no part; of anchors that repeat an id, the smallest (label, vector)
counts; other repeated rows count each; shorter vectors end in zeros; components
saturate at 2**28 steps; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitpulse.llm.batches import in_slices
from transitpulse.session import new_run_dir

STEPS = 256  # whole steps in a component of 1
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)  # a negative's score in percent of the positive's

BLOCK = 1024  # anchors in a spanning tree
GROUP = 65_536  # anchors that a task holds, about
SLICE = 4_000_000  # rows that a task streams, about
_ROWS = 1024  # rows scored at once
_SATURATED = 1 << 28

_ANCHOR = "vec_id long, label int, vector array<int>, root long, parent int, edge double, place int"
_BEST = "anchor_id long, place int, vec_id long, score long"


def usable_vectors(rows: DataFrame, vector: str = "embedding", steps: int = STEPS) -> DataFrame:
    """vec_id, label and ``vector`` in whole steps of the rows that take part."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * steps, F.lit(_SATURATED)), F.lit(-_SATURATED)))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & finite)
    return known.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("int").alias("label"),
        F.transform(vector, lambda x: whole(x).cast("int")).alias("vector"),
    )


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width`` columns, cut or filled up with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((sizes.size, width), dtype=np.int64)
    inside = np.arange(sizes.max(initial=0)) < sizes[:, None]
    row, column = np.nonzero(inside)
    fits = column < width
    out[row[fits], column[fits]] = vectors.flatten().to_numpy()[fits]
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:  # floating point is exact there, and much faster
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths, rounded up a little so that bounds from them are safe."""
    return np.sqrt((vectors.astype(float) ** 2).sum(axis=1)) * (1 + 1e-9)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent (-1 for the root, row 0) and edge length of every row: its nearest neighbour among the rows before it."""
    squares = (vectors.astype(float) ** 2).sum(axis=1)
    apart = squares[:, None] + squares - 2 * products(vectors, vectors)
    apart[np.triu_indices(squares.size)] = np.inf
    parent = apart.argmin(axis=1)
    parent[0] = -1
    return parent, np.where(parent < 0, 0, lengths(vectors - vectors[parent]))


def _with_trees(block: int):
    """Blocks of up to ``block`` rows in order, with root, parent, edge and place in the tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, block):
            width = pc.max(pc.list_value_length(batch["vector"])).as_py()
            parent, edge = spanning_tree(matrix(batch["vector"], width))
            root = np.full(parent.size, batch["vec_id"][0].as_py())
            places = [pa.array(parent, pa.int32()), pa.array(edge), pa.array(np.arange(parent.size), pa.int32())]
            names = ["root", "parent", "edge", "place"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(root), *places], [*batch.schema.names, *names])

    return run


def _similar_first(vector: str = "vector", signs: int = 16) -> list[Column]:
    """An order in which similar vectors are near each other: by label, then by the signs of the first components."""
    return [F.col("label"), F.array_join(F.transform(F.slice(vector, 1, signs), lambda x: (x < 0).cast("int").cast("string")), ""), F.col("vec_id")]


class Tree:
    """A block of anchors and the best rows found so far in each of their windows.

    ``low`` and ``high`` bound the scores of each anchor's windows (a column each; an empty window has low above high).
    """

    def __init__(self, ids, labels, vectors, parent, edge, low, high, same_label: bool, most: int) -> None:
        self.ids, self.labels, self.vectors, self.parent, self.edge = ids, labels, vectors, parent, edge
        self.low, self.high, self.same_label, self.most = low, high, same_label, most
        depth = np.zeros(ids.size, dtype=np.int64)
        for i in range(1, ids.size):
            depth[i] = depth[parent[i]] + 1
        self.levels = [np.flatnonzero(depth == d) for d in range(depth.max(initial=0) + 1)]
        self.best = np.zeros((4, 0), dtype=np.int64)  # anchor, window, score, id
        self.new: list[np.ndarray] = []

    def feed(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score rows against all anchors whose windows they can reach."""
        size = lengths(vectors)
        fits = (self.labels[:, None] == labels) == self.same_label
        fits &= self.ids[:, None] != ids
        above = np.empty((self.ids.size, ids.size))
        below = np.empty_like(above)
        for level in self.levels:
            parent, reach = self.parent[level], self.edge[level][:, None] * size
            if parent[0] < 0:
                rows = np.arange(ids.size)
            else:
                above[level], below[level] = above[parent] + reach, below[parent] - reach
                low, high = self.low[level].min(axis=1), self.high[level].max(axis=1)
                near = fits[level] & (above[level] >= low[:, None]) & (below[level] <= high[:, None])
                rows = np.flatnonzero(near.any(axis=0))
            if rows.size:
                at = np.ix_(level, rows)
                above[at] = below[at] = scores = products(self.vectors[level], vectors[rows])
                self._keep(level, scores, fits[at], ids[rows])

    def _keep(self, level: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        for window in range(self.low.shape[1]):
            low, high = self.low[level, window, None], self.high[level, window, None]
            anchor, row = np.nonzero(fits & (scores >= low) & (scores <= high))
            self.new.append(np.stack([level[anchor], np.full(anchor.size, window), scores[anchor, row], ids[row]]))
        if sum(part.shape[1] for part in self.new) > self.best.shape[1] // 4:
            self.settle()

    def settle(self) -> np.ndarray:
        """The best rows of every window (anchor, window, score, id); what cannot beat them is passed over from now on."""
        found = np.concatenate([self.best, *self.new], axis=1)
        found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
        starts = np.flatnonzero(np.diff(found[0] * self.low.shape[1] + found[1], prepend=-1))
        rank = np.arange(found.shape[1]) - np.repeat(starts, np.diff(starts, append=found.shape[1]))
        self.best, self.new = found[:, rank < self.most], []
        anchor, window, score, _ = found[:, rank == self.most - 1]
        self.low[anchor, window] = score
        return self.best


def best_rows(anchors: DataFrame, vectors: DataFrame, same_label: bool, most: int, share: tuple[int, int] | None = None) -> DataFrame:
    """The ``most`` best rows for every window of every anchor: anchor_id, place (of the window), vec_id, score, rank.

    ``anchors`` have trees and ``scores``, an array. With ``share``, each of them opens a window from the first to the
    second percentage of it; without, every anchor has one window for all scores.
    """
    parallel = anchors.sparkSession.sparkContext.defaultParallelism
    groups = max(1, round(anchors.count() / GROUP))
    slices = max(parallel, round(vectors.count() / SLICE))

    def windows(scores: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if share is None:
            return np.full((len(scores), 1), -(2**62)), np.full((len(scores), 1), 2**62)
        counts = pc.list_value_length(scores).to_numpy()
        filled = matrix(scores, max(1, counts.max(initial=0)))
        low, high = -(-share[0] * filled // 100), share[1] * filled // 100
        missing = np.arange(filled.shape[1]) >= counts[:, None]
        low[missing], high[missing] = 2**62, -(2**62)
        return low, high

    def trees(table: pa.Table) -> list[Tree]:
        width = pc.max(pc.list_value_length(table["vector"])).as_py()
        starts = np.flatnonzero(table["place"].to_numpy() == 0).tolist()
        found = []
        for start, end in zip(starts, [*starts[1:], table.num_rows]):
            block = table.slice(start, end - start).combine_chunks()
            column = lambda name: block[name].to_numpy().copy()
            vectors, scores = (block[c].combine_chunks() for c in ("vector", "scores"))
            found.append(
                Tree(column("vec_id"), column("label"), matrix(vectors, width), column("parent"), column("edge"), *windows(scores), same_label, most)
            )
        return found

    def results(held: list[Tree]) -> Iterator[pa.RecordBatch]:
        for tree in held:
            anchor, window, score, row = tree.settle()
            columns = [pa.array(tree.ids[anchor]), pa.array(window, pa.int32()), pa.array(row), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "place", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, held = None, [], []
        for batch in in_slices(batches, _ROWS):
            cells = batch["cell"].to_numpy()
            for start, end in _stretches(cells, batch["place"].is_valid().to_numpy(zero_copy_only=False)):
                part = batch.slice(start, end - start)
                if cells[start] != cell:
                    yield from results(held)
                    cell, waiting, held = cells[start], [], []
                if part["place"][0].is_valid:
                    waiting.append(part)
                    continue
                if waiting:
                    held, waiting = trees(pa.Table.from_batches(waiting)), []
                for tree in held:
                    tree.feed(part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], tree.vectors.shape[1]))
        yield from results(held)

    group = F.pmod(F.xxhash64("root"), F.lit(groups)) * slices
    left = anchors.withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.lit(slices - 1)), lambda s: s + group)))
    every_group = F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: g * slices + F.pmod(F.xxhash64("vec_id"), F.lit(slices)))
    right = vectors.withColumn("cell", F.explode(every_group))
    grid = left.unionByName(right, allowMissingColumns=True).repartition(groups * slices, "cell")
    grid = grid.sortWithinPartitions("cell", F.col("root").asc_nulls_last(), F.col("place"))
    found = grid.mapInArrow(run, _BEST)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _stretches(*columns: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the stretches of rows over which no column changes."""
    change = np.zeros(columns[0].size - 1, dtype=bool)
    for column in columns:
        change |= column[1:] != column[:-1]
    edges = [0, *(np.flatnonzero(change) + 1).tolist(), columns[0].size]
    return list(zip(edges, edges[1:]))


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    vector: str = "embedding",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    share: tuple[int, int] = WINDOW,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for the anchors among ``rows``."""
    spark = rows.sparkSession
    folder = new_run_dir(spark, "hard-negatives")
    usable_vectors(rows, vector).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")

    first = F.min(F.struct("label", "vector")).alias("row")
    anchors = vectors.where(is_anchor).groupBy("vec_id").agg(first).select("vec_id", "row.*")
    near = anchors.repartitionByRange(*_similar_first()).sortWithinPartitions(*_similar_first())
    near.mapInArrow(_with_trees(BLOCK), _ANCHOR).write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")

    nothing = F.array().cast("array<long>")
    best_rows(anchors.withColumn("scores", nothing), vectors, True, positives).write.parquet(f"{folder}/positives")
    found = spark.read.parquet(f"{folder}/positives").select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    scores = F.transform(F.array_sort(F.collect_list(F.struct("place", "positive_score"))), lambda x: x["positive_score"])
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(scores.alias("scores"))
    anchors = anchors.join(windows, "vec_id", "left").withColumn("scores", F.coalesce("scores", nothing))
    mined = best_rows(anchors, vectors, False, negatives, share)
    return mined.join(found, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
