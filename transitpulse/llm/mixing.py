"""Mix sources to target weights by iterative proportional fitting.

The tokens of every source, language and topic are counted. Raking then scales
the cells until each of the three marginals has its target share, and documents
are drawn as often as follows from their cell's weight and a budget of tokens:
those of scarce cells more than once, if their share asks for it. The budget sets
the common factor, so no cell thins out the others. Topics are clusters of the
corpus's own words. Everything runs on DataFrames, without Python in the tasks.

Defined results: a null source, language or topic is a value of its own; empty
and null texts count as one token; rows of one id and cell are drawn alike, and those
without an id by their text; an empty table gives no rows. Where the targets of two
marginals contradict each other, the topics' targets are met.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.llm.ids import document_key
from transitpulse.llm.topics import count_words, fit_counts, name_topics
from transitpulse.session import new_run_dir, table_path

MARGINS = ("source", "lang", "topic")
FLATTENING = 0.9  # target shares follow the present shares to this power
SWEEPS = 8


def rake(cells: DataFrame, targets: Mapping[str, DataFrame] | None = None, sweeps: int = SWEEPS) -> DataFrame:
    """``cells`` (the margins and ``tokens``) with ``weight``: the factor that brings every margin to its target.

    ``targets`` maps a margin to a table of its value and ``share``; a margin
    without one gets its present shares to the power ``FLATTENING``. Each sweep
    is written to the shared folder, so the plan stays short.
    """
    spark = cells.sparkSession
    folder = new_run_dir(spark, "raking")
    named = cells.select(*[F.coalesce(m, F.lit("\0")).alias(m) for m in MARGINS], F.col("tokens").cast("double").alias("tokens"))
    for m in MARGINS:
        if targets and m in targets:
            share = targets[m].groupBy(F.coalesce(m, F.lit("\0")).alias(m)).agg(F.sum("share").alias(f"{m}_share"))
        else:
            share = named.groupBy(m).agg(F.pow(F.sum("tokens"), F.lit(FLATTENING)).alias(f"{m}_share"))
        named = named.join(share, m, "left").fillna(0.0, [f"{m}_share"])
    named = named.withColumn("fitted", F.col("tokens"))
    for sweep in range(sweeps):
        for m in MARGINS:
            # Shares need not add up to one: the last step before the draw removes any common factor.
            scales = named.groupBy(m).agg(F.try_divide(F.first(f"{m}_share"), F.sum("fitted")).alias("scale"))
            fitted = F.coalesce(F.col("fitted") * F.col("scale"), F.lit(0.0))
            named = named.join(scales, m).withColumn("fitted", fitted).drop("scale")
        named.write.parquet(f"{folder}/{sweep}")
        named = spark.read.parquet(f"{folder}/{sweep}")
    return named.select(*MARGINS, "tokens", (F.col("fitted") / F.col("tokens")).alias("weight"))


def _drawn(docs: DataFrame, carried: list[Column], targets: Mapping[str, DataFrame] | None, seed: int, budget: float | None) -> DataFrame:
    """``draw``, with the ``carried`` columns of every document. Texts are measured once; what is written is used from then on."""
    spark = docs.sparkSession
    texts = docs.select(document_key().alias("_key"), "doc_id", "source", "lang", F.coalesce("text", F.lit("")).alias("text"), *carried)
    tokens = F.greatest(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(1)).cast("long")
    folder = new_run_dir(spark, "mixing")
    count_words(texts.withColumn("_tokens", tokens)).drop("text").write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    rows = name_topics(measured, fit_counts(measured)).withColumn("tokens", F.col("_tokens")).drop("_tokens")
    rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).write.parquet(f"{folder}/cells")
    cells = rake(spark.read.parquet(f"{folder}/cells"), targets)
    wanted = F.sum("tokens") if budget is None else F.lit(float(budget))
    factor = cells.agg(F.try_divide(wanted, F.sum(F.col("tokens") * F.col("weight"))).alias("factor"))
    rate = F.coalesce(F.col("weight") * F.col("factor"), F.lit(0.0))
    rates = cells.join(F.broadcast(factor)).select(*[F.col(m).alias(f"_{m}") for m in MARGINS], "weight", rate.alias("rate"))
    same = [F.coalesce(F.col(m), F.lit("\0")) == F.col(f"_{m}") for m in MARGINS]
    chance = F.pmod(F.xxhash64("_key", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    whole = F.floor("rate")
    copies = whole + (chance < F.col("rate") - whole).cast("long")
    found = rows.join(rates, same).withColumn("copies", copies).where("copies > 0")
    return found.select(*rows.columns[1:], "weight", F.least("rate", F.lit(1.0)).alias("probability"), "copies")


def draw(
    docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, seed: int = 0, budget: float | None = None
) -> DataFrame:
    """The drawn documents' id, margins, ``tokens``, ``weight``, ``probability`` to be drawn at all, and ``copies``.

    ``copies`` tells how often a document is drawn. All draws together have about
    ``budget`` tokens, by default as many as ``docs``. A document's draw depends
    on its id, its cell's weight and ``seed`` alone.
    """
    return _drawn(docs, [], targets, seed, budget)


def drawn_documents(
    docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, seed: int = 0, budget: float | None = None
) -> DataFrame:
    """The documents that ``draw`` chooses, with their own columns, each as often as it is drawn."""
    found = _drawn(docs, [F.struct(*docs.columns).alias("document")], targets, seed, budget)
    return found.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The drawn documents of the stored corpus, with their weights."""
    return draw(spark.read.parquet(table_path(base_dir, "documents")))
