"""Exact deduplication that takes the frequent texts out of the shuffle.

Texts are equal when they are identical after lower-casing A to Z. Only their
digests are compared, and these are written once. The Misra-Gries summary of
``freqItems`` names every digest that makes up more than a given share of the
rows (and some that do not). These few are counted exactly, and the winners of
the truly frequent ones are broadcast: a row of a hot group learns its fate where
it is read. All other digests are shuffled, in groups that have at most that share
of the rows.

Defined results: a null text counts as empty; of equal texts the row with the
largest ``doc_id`` stays; rows that repeat an id and its text are one document and
share its fate; rows without an id stay only if no equal text has one; other columns
are ignored by :func:`mark_copies` and kept by :func:`without_copies`; an empty
table gives no rows.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitpulse.session import new_run_dir, table_path

FREQUENT = 0.001  # share of all rows from which a text is frequent; at most 1 / FREQUENT texts are


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text with A to Z in lower case; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), 256)


def _group() -> dict[str, Column]:
    """What a group of equal texts decides for all its rows."""
    return {"keep_id": F.max("doc_id"), "group_size": F.count(F.lit(1))}


def frequent_texts(digests: DataFrame, share: float = FREQUENT) -> DataFrame:
    """The digests that make up more than ``share`` of the rows, with the id that stays and their exact number."""
    named = digests.stat.freqItems(["text_sha256"], share).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    counted = digests.join(F.broadcast(named), "text_sha256").groupBy("text_sha256").agg(
        *[value.alias(name) for name, value in _group().items()]
    )
    return counted.where(F.col("group_size") > digests.count() * share)


def mark_copies(docs: DataFrame, share: float = FREQUENT) -> DataFrame:
    """One row per document: doc_id, keep_id (of the row that stays), group_size, kept and text_sha256."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "exact-copies")
    docs.select("doc_id", text_digest().alias("text_sha256")).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    frequent_texts(digests, share).coalesce(1).write.parquet(f"{folder}/frequent")
    frequent = F.broadcast(spark.read.parquet(f"{folder}/frequent"))

    alike = Window.partitionBy("text_sha256")
    rest = digests.join(frequent, "text_sha256", "left_anti")
    rest = rest.withColumns({name: value.over(alike) for name, value in _group().items()})
    found = digests.join(frequent, "text_sha256").unionByName(rest)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, share: float = FREQUENT) -> DataFrame:
    """The documents that stay, with their own columns."""
    gone = mark_copies(docs, share).where("not kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    same = docs["doc_id"].eqNullSafe(gone["_id"]) & (text_digest() == gone["_digest"])
    return docs.join(gone.distinct(), same, "left_anti")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the stored documents are copies, and of which."""
    return mark_copies(spark.read.parquet(table_path(base_dir, "documents")))
