"""Quality rules: document statistics judged by fixed limits and by boosted trees.

The statistics of a whole text are counted in one pass. Two limits reject a
document outright (too few words, too much repetition); the rest is judged by
trees fitted to labelled documents. Repetition, symbols and duplicate lines can
only lower the model's verdict, which keeps it sane outside the labelled range.

Defined results: a null or empty text has no words and fails; repeated rows are
judged alike, with or without an id; other columns are carried along; without
usable labels the trees keep what the limits keep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.llm.batches import in_slices, map_texts
from transitpulse.llm.boosting import Trees, fit, fit_spread
from transitpulse.llm.words import shingle_hashes, word_hashes
from transitpulse.session import new_run_dir, table_path

LEAST_WORDS = 50
MOST_REPEATED = 0.5  # share of words in repeated windows
WINDOW = 3
COLLECTED_ROWS = 20_000  # labels that are fitted at once; more are fitted where they are stored
REJECT_BELOW = 0.3  # documents less likely than this to be good are rejected

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MORE = ("n_lines", "n_upper", "n_digits", "n_punctuation", "n_exclaims", "n_distinct_words", "n_words_again")
_STATS = ", ".join(f"{c} long" for c in COUNTS + _MORE)
FEATURES = (
    "words", "word_length", "symbols", "dup_lines", "repeats", "line_words", "upper", "digits", "punctuation",
    "exclaims", "distinct", "same_word_runs",
)
MONOTONE = {FEATURES.index(f): -1 for f in ("symbols", "dup_lines", "repeats", "exclaims", "same_word_runs")}

_SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
_BLANKS = np.array([0x20, *range(0x09, 0x0E)])


def text_counts(data: bytes) -> list[int]:
    """The values of ``COUNTS`` and the further counts that the trees use, for one UTF-8 text."""
    bytes_seen = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    words = word_hashes(data)
    n, repeated = words.size, 0
    if n >= WINDOW:
        windows = shingle_hashes(words, WINDOW)
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1)
        inside = np.zeros(n, dtype=bool)
        for i in range(WINDOW):
            inside[starts + i] = True
        repeated = int(inside.sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    characters = data.__len__() - int(bytes_seen[0x80:0xC0].sum())  # without UTF-8 continuation bytes
    return [
        n,
        characters - int(bytes_seen[_BLANKS].sum()),
        int(bytes_seen[_SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        int(bytes_seen[65:91].sum()),
        int(bytes_seen[48:58].sum()),
        int(bytes_seen[[0x21, 0x2C, 0x2E, 0x3A, 0x3B, 0x3F]].sum()),
        int(bytes_seen[0x21]),
        int(np.unique(words).size),
        int((words[1:] == words[:-1]).sum()),
    ]


def features(counts: np.ndarray) -> np.ndarray:
    """The columns of ``FEATURES`` from rows of counts."""
    n, chars, symbols, dup, repeated, lines, upper, digits, points, exclaims, distinct, again = counts.T.astype(float)
    some, line, char = np.maximum(n, 1), np.maximum(lines, 1), np.maximum(chars, 1)
    return np.stack(
        [np.log1p(n), chars / some, symbols / some, dup / line, repeated / some, n / line, upper / char,
         digits / char, points / some, exclaims / some, distinct / some, again / some], axis=1
    )


def _count_rows(texts: pa.Array) -> np.ndarray:
    """A row of counts for every text; null is empty."""
    rows = [text_counts(t.as_py() or b"") for t in texts.cast(pa.binary())]
    return np.array(rows, dtype=np.int64).reshape(-1, len(COUNTS + _MORE))


def with_counts(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col`` and the counts of every text."""
    names = COUNTS + _MORE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            columns = _count_rows(batch["text"]).T
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, columns)], ["id", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return map_texts(rows, run, f"id {kind}, {_STATS}").withColumnRenamed("id", id_col)


def _with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the columns of ``FEATURES`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            columns = features(_count_rows(batch["text"])).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", *FEATURES])

    kind, columns = docs.schema["doc_id"].dataType.simpleString(), ", ".join(f"{c} double" for c in FEATURES)
    return map_texts(docs.select("doc_id", "text"), run, f"doc_id {kind}, {columns}")


def train(docs: DataFrame, labels: DataFrame, rows: int = COLLECTED_ROWS) -> Trees:
    """Trees for the probability that a document's ``quality`` label is 1, fitted to all labels.

    Up to ``rows`` labels are collected and fitted at once. More stay in the shared
    folder, and the trees are fitted where they are stored.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    if known.count() > rows:
        # Features are joined, not texts, so that no text is shuffled.
        folder = new_run_dir(docs.sparkSession, "quality-features")
        _with_features(docs).join(known, "doc_id").select(F.col("quality").cast("double"), *FEATURES).write.parquet(folder)
        return fit_spread(docs.sparkSession.read.parquet(folder), FEATURES, "quality", MONOTONE)
    marked = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    found = with_counts(marked.select(F.struct("doc_id", "quality").alias("key"), "text"), "key")
    data = found.orderBy("key.doc_id").select("key.quality", *COUNTS, *_MORE).collect()
    counts = np.array([r[1:] for r in data], dtype=np.int64).reshape(-1, len(COUNTS + _MORE))
    return fit(features(counts), np.array([r[0] for r in data], dtype=float), MONOTONE)


def verdicts(counts: np.ndarray, trees: Trees, reject_below: float = REJECT_BELOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows of counts: whether a fixed limit fails, whether the document is kept, and the trees' probability."""
    words, repeated = counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")]
    failed = (words < LEAST_WORDS) | (repeated > MOST_REPEATED * words)
    quality = trees.predict(features(counts))
    return failed, ~failed & (quality >= reject_below), quality


def judge(docs: DataFrame, trees: Trees, reject_below: float = REJECT_BELOW) -> DataFrame:
    """doc_id, the counts, ``base_failed`` (a fixed limit), ``kept`` and ``quality`` (the trees' probability)."""
    names = ["doc_id", *COUNTS, "base_failed", "kept", "quality"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            counts = _count_rows(batch["text"])
            columns = [*counts.T[: len(COUNTS)], *verdicts(counts, trees, reject_below)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = ", ".join(f"{c} long" for c in COUNTS)
    return map_texts(docs.select("doc_id", "text"), run, f"doc_id {kind}, {counted}, base_failed boolean, kept boolean, quality double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with trees fitted to the stored labels."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return judge(docs, train(docs, spark.read.parquet(table_path(base_dir, "labels"))))


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that pass, with their own columns, judged where they are read."""
    trees = train(docs, spark.read.parquet(table_path(base_dir, "labels")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            _, kept, _ = verdicts(_count_rows(batch["text"]), trees)
            yield batch.filter(pa.array(kept))

    return map_texts(docs, run, docs.schema)
