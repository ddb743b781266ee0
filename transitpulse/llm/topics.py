"""Topics of documents, as clusters of the words that they use.

The texts of all documents set the weight of every word (rare words count more) and
the centres of the clusters. Every document then gets the topic whose centre is
nearest to its own whole text, row by row and without a shuffle. Texts are cut into
words once; what is fitted and compared is their word counts.

Defined results: letters of either case are alike; texts without letters have a
null topic.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.session import new_run_dir

TOPICS = 16
FEATURES = 1 << 12  # buckets of words
_COUNTED = ["word_counts", "has_words"]


def count_words(rows: DataFrame) -> DataFrame:
    """``rows`` with ``word_counts``, a vector over the buckets of words in ``text``, and ``has_words``."""
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))
    held = rows.select(F.struct("*").alias("row"), words.alias("words"))
    counted = HashingTF(inputCol="words", outputCol="word_counts", numFeatures=FEATURES).transform(held)
    return counted.select("row.*", "word_counts", (F.size("words") > 0).alias("has_words"))


def fit_counts(counted: DataFrame, topics: int = TOPICS, seed: int = 0) -> PipelineModel | None:
    """Clusters of all rows of ``count_words``, which should be stored, as they are read several times; None if none has words."""
    counts = counted.where("has_words").select("word_counts")
    if counts.isEmpty():
        return None
    weights = Pipeline(stages=[IDF(inputCol="word_counts", outputCol="weighted"), Normalizer(inputCol="weighted", outputCol="features")])
    weights = weights.fit(counts)
    features = weights.transform(counts)
    # Random first centres divide large languages too, distant ones find every clear kind; the tighter clusters are kept.
    # The block solver fails on fewer different texts than topics.
    means = KMeans(k=topics, featuresCol="features", predictionCol="cluster", seed=seed, maxIter=10, solver="row")
    fitted = [means.copy().setInitMode(start).fit(features) for start in ("random", "k-means||")]
    return PipelineModel([*weights.stages, min(fitted, key=lambda model: model.summary.trainingCost)])


def name_topics(counted: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Rows of ``count_words`` with ``topic``, the number of their cluster as text, in place of the counts."""
    if model is None:
        return counted.drop(*_COUNTED).withColumn("topic", F.lit(None).cast("string"))
    held = counted.select(*_COUNTED, F.struct(*[c for c in counted.columns if c not in _COUNTED]).alias("row"))
    topic = F.when(F.col("has_words"), F.col("cluster").cast("string"))
    return model.transform(held).select("row.*", topic.alias("topic"))


def fit_topics(texts: DataFrame, topics: int = TOPICS, seed: int = 0) -> PipelineModel | None:
    """Clusters of all ``text`` values; None if they have no words."""
    folder = new_run_dir(texts.sparkSession, "topic-words")
    count_words(texts.select("text")).select(*_COUNTED).write.parquet(folder)
    return fit_counts(texts.sparkSession.read.parquet(folder), topics, seed)


def with_topics(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``rows`` with ``topic``, the number of the cluster of their ``text``, as text."""
    return name_topics(count_words(rows), model)
