"""Periodic runs of words: stretches of a text that say the same words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical) that holds at least ``repeats`` periods and ``least`` words,
and that no neighbouring word extends. Every whole text is searched through a
dictionary of basic factors: all factors whose length is a power of two get
names, each length from the names of the half. The next occurrence of a factor,
if it lies within the factor's own length, proposes its distance as a period, and
proposals of one period at consecutive words are one run. A period is looked for
at one factor length only, so no run is found twice. Factors that occur once
cannot lie in a longer run and are dropped at once, so ordinary prose is done
after a few lengths.

Defined results: a null or empty text has no words and no runs; repeated rows are
searched alike; other columns are ignored; an empty table gives no rows. Memory
follows the longest single text, with about 200 bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.batches import in_slices

LEAST_WORDS = 6
LEAST_REPEATS = 4

_RUNS = "array<struct<start:long,length:long,period:long>>"


def find_runs(words: np.ndarray, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows of start, length and period, by start, then period, of all runs in a sequence of word numbers.

    ``repeats`` is 3 or more: from there on, every run holds a factor of each length that its period needs.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than three periods are not searched")
    n, size, names, at = words.size, 1, words, np.arange(words.size)
    found = [np.zeros((0, 3), dtype=np.int64)]
    while at.size and size * repeats < 2 * n:
        at = at[np.argsort(names[at], kind="stable")]
        again = np.diff(names[at]) == 0
        step = np.diff(at)
        # Distances up to half the length were proposed by shorter factors.
        proposed = again & (step <= size) & (2 * step > size)
        if proposed.any():
            start, period = at[:-1][proposed], step[proposed]
            order = np.argsort(start)
            start, period = start[order], period[order]
            first = np.flatnonzero(np.concatenate([[True], (np.diff(start) != 1) | (np.diff(period) != 0)]))
            last = np.concatenate([first[1:], [start.size]]) - 1
            runs = np.stack([start[first], start[last] - start[first] + period[first] + size, period[first]], axis=1)
            found.append(runs[runs[:, 1] >= np.maximum(least, repeats * runs[:, 2])])

        repeated = np.concatenate([[False], again]) | np.concatenate([again, [False]])
        named = np.full(n, -1, dtype=np.int64)
        named[at[repeated]] = np.cumsum(np.concatenate([[True], ~again]))[repeated]
        at = np.sort(at[repeated])
        at = at[at + size < n]
        at = at[named[at + size] >= 0]
        names = np.zeros(n, dtype=np.int64)
        names[at] = named[at] * (n + 1) + named[at + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def once_each(size: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``size`` words stay when every run is cut down to its first period."""
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) == 0


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> DataFrame:
    """doc_id, the ``runs`` of every text (start, length, period) and ``collapsed``, the text without their repeats.

    In ``collapsed``, the words that stay are joined by single blanks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found, texts = [], []
            for text in batch["text"]:
                words = text.as_py().split()
                numbers = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
                found.append(find_runs(numbers, least, repeats))
                if found[-1].size:
                    words = compress(words, once_each(numbers.size, found[-1]).tolist())
                texts.append(b" ".join(words))
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            fields = [pa.array(column) for column in np.concatenate(found).T]
            runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], runs, pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    bodies = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = bodies.mapInArrow(run, f"doc_id {kind}, runs {_RUNS}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, its longest run (of equals the first, then the shortest period), and digests.

    ``runs_sha256`` is over lines of start, length and period; ``collapsed_sha256`` over the text without repeats.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    found = periodic_runs(docs).withColumn("_longest", longest)
    length, period = F.col("_longest.length"), -F.col("_longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.col2")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
