"""Forecast of the time to the next stop, from the usual time and the pace of the run so far.

The usual time between two stops is the median of past runs. A run that has been
slow keeps on being slow, so the logarithm of a hop's time over its usual time is
predicted from those of the earlier hops of its run by a linear regression, fitted
to past hops.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.operators.activity import usual_times

SOFTENING = 10.0  # seconds added to both times of a ratio, so that the shortest hops do not rule it
NOTHING_KNOWN = 60.0  # usual seconds where no hop was ever seen

_FEATURES = ["pace", "last_pace", "starts"]
_PAIR = ["from_stop", "to_stop"]


def usual_hops(past: DataFrame) -> DataFrame:
    """The median seconds of every pair of stops, and of all hops in a row without stops."""
    everywhere = usual_times(past.select(F.lit(None).cast("string").alias("from_stop"), F.lit(None).cast("string").alias("to_stop"), "seconds"), _PAIR)
    return usual_times(past, _PAIR).union(everywhere).select(*_PAIR, F.col("median_s").alias("usual"))


def with_pace(hops: DataFrame, usual: DataFrame) -> DataFrame:
    """Hops with their ``usual`` time, the ``target`` of the model, and what is known when the first stop is passed."""
    overall = usual.where("from_stop is null").agg(F.first("usual")).scalar()
    found = hops.join(usual, _PAIR, "left").withColumn("usual", F.coalesce("usual", overall, F.lit(NOTHING_KNOWN)).cast("double"))
    target = F.ln((F.col("seconds") + SOFTENING) / (F.col("usual") + SOFTENING))
    run = Window.partitionBy("id", "trip", "run").orderBy("passed_at")
    found = found.withColumn("target", target)
    so_far = F.avg("target").over(run.rowsBetween(Window.unboundedPreceding, -1))
    last = F.lag("target").over(run)
    return found.withColumns({
        "pace": F.coalesce(so_far, F.lit(0.0)), "last_pace": F.coalesce(last, F.lit(0.0)), "starts": last.isNull().cast("double"),
    })


def fit(past: DataFrame) -> PipelineModel:
    """The model of a hop's pace; ``past`` comes from :func:`with_pace` and has rows."""
    regression = LinearRegression(featuresCol="features", labelCol="target", predictionCol="predicted", regParam=1e-4)
    return Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"), regression]).fit(past)


def forecast(hops: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``hops`` from :func:`with_pace` with ``predicted_s``; without a model the usual time is the forecast."""
    if model is None:
        return hops.withColumn("predicted_s", F.col("usual"))
    seconds = F.exp("predicted") * (F.col("usual") + SOFTENING) - SOFTENING
    return model.transform(hops).withColumn("predicted_s", F.greatest(seconds, F.lit(0.0)))
