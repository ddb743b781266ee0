"""Document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once: the top bits choose a bin, and each bin
keeps its smallest hash. Empty bins copy from a filled bin that a universal hash
of the bin and the attempt chooses, which keeps the estimate unbiased for short
texts (optimal densification). Four low-order bits of each bin are kept, one hex
digit per bin. Two fingerprints agree in a bin by chance once in sixteen times;
the estimate is corrected for that.

Defined results: a null or empty text has the fingerprint of an empty set, all
zeros, and is fully alike to another such text only; a text of fewer than five
words is one shingle; repeated rows get equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.llm.words import mix, shingle_hashes, word_hashes
from transitpulse.session import new_run_dir, table_path

WIDTH = 5
BINS_LOG2 = 8
BINS = 1 << BINS_LOG2
_U64 = np.uint64
_NONE = np.iinfo(np.uint64).max
_DIGITS = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)


def _donors() -> Iterator[np.ndarray]:
    """For every attempt, the bin that each empty bin looks into."""
    bins, attempt = np.arange(BINS, dtype=np.uint64), 1
    while True:
        yield (mix(bins * _U64(0x9E3779B97F4A7C15) + _U64(attempt)) >> _U64(64 - BINS_LOG2)).astype(np.int64)
        attempt += 1


def fingerprint(text: str | bytes) -> str:
    """One hex digit per bin."""
    data = text.encode() if isinstance(text, str) else text
    hashes = shingle_hashes(word_hashes(data, lower=True), WIDTH)
    if not hashes.size:
        return "0" * BINS
    bins = np.full(BINS, _NONE)
    np.minimum.at(bins, (hashes >> _U64(64 - BINS_LOG2)).astype(np.int64), hashes)
    filled = bins != _NONE
    missing = np.flatnonzero(~filled)
    for donors in _donors():
        if not missing.size:
            break
        found = filled[donors[missing]]
        bins[missing[found]] = bins[donors[missing[found]]]
        missing = missing[~found]
    return _DIGITS[(mix(bins) & _U64(15)).astype(np.int64)].tobytes().decode()


def likeness(a: str, b: str) -> float:
    """Estimated Jaccard similarity of the texts behind two fingerprints, from 0 to 1."""
    if a == b:
        return 1.0
    empty = "0" * BINS
    if empty in (a, b):
        return 0.0
    same = np.mean(np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8))
    return float(max(0.0, (same - 1 / 16) / (1 - 1 / 16)))


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a ``fingerprint`` column."""

    @F.pandas_udf("string")
    def of(texts):
        return texts.map(fingerprint)

    return docs.withColumn("fingerprint", of(F.coalesce(F.col(text), F.lit(""))))


_COLUMNS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare(doc_id: int, text: str, mark: str, head: str, next_mark: str) -> tuple:
    """A document's row, given the start of the next text and that text's fingerprint."""
    cut = len(text) // 3
    edited = text[: len(text) - cut] + head[:cut]
    edited_mark = fingerprint(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, mark, edited_mark, likeness(mark, edited_mark), likeness(mark, next_mark)


def edit_stability(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit: each document against itself with its last third replaced.

    The new ending is the start of the next document by descending id (after
    the last comes the first). Documents are dealt out by ranges of ids, so the
    next one is the next row; only the last document of each range has its
    partner elsewhere. Those rows are written with their texts and joined to
    the first documents of the ranges that follow.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "fingerprints")
    names = [c.split()[0] for c in _COLUMNS.split(", ")]
    edge = "edge string, range int, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, place = None, TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                mark = fingerprint(text)
                if last:
                    rows.append((*_compare(*last, text, mark), None, None, None))
                else:
                    rows.append((doc_id, None, None, mark, None, None, None, "first", place, text))
                last = (doc_id, text, mark)
            yield _batch(rows)
        if last:
            yield _batch([(last[0], None, None, last[2], None, None, None, "last", place, last[1])])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), pa.string(), pa.int32(), pa.string()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*names, "edge", "range", "text"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"))
    dealt.mapInArrow(run, f"{_COLUMNS}, {edge}").write.parquet(folder)
    found = spark.read.schema(f"{_COLUMNS}, {edge}").parquet(folder)

    # The driver sees the numbers of the ranges that hold rows, never their texts.
    ranges = sorted(r[0] for r in found.where("edge = 'first'").select("range").collect())
    follows = spark.createDataFrame([*zip(ranges, ranges[1:] + ranges[:1])], "range int, next_range int")
    last = found.where("edge = 'last'").select("range", "doc_id", "text", "fingerprint")
    first = found.where("edge = 'first'").select(
        F.col("range").alias("next_range"), F.col("text").alias("head"), F.col("fingerprint").alias("next_mark")
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([(*_compare(*row.values()), None, None, None) for row in batch.to_pylist()])

    edges = last.join(follows, "range").join(first, "next_range").select("doc_id", "text", "fingerprint", "head", "next_mark")
    edges = edges.mapInArrow(join, f"{_COLUMNS}, {edge}")
    return found.where("edge is null").union(edges).select(*names)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return edit_stability(spark.read.parquet(table_path(base_dir, "documents")))
