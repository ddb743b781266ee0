"""Prepare a text corpus for training: five stages from raw documents to tokens.

``run(spark, folder)`` reads ``documents`` (and the quality ``labels``) from the
folder. Every stage is written as Parquet to the shared work folder and read
again by the next, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitpulse.llm import bpe, jaccard, mixing, quality, secrets
from transitpulse.session import new_run_dir, table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality.good_documents(spark, docs, sf_dir)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies, the document with the smallest id stays."""
    return jaccard.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets in the texts are masked; every document stays."""
    return secrets.mask_secrets(docs, new_run_dir(spark, "secret-ledger"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are drawn so that sources, languages and topics get their shares, scarce ones more than once."""
    return mixing.drawn_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_documents(docs, bpe.read_vocabulary(bpe.default_vocabulary()))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
