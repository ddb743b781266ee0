"""The quickest journeys over the whole network of stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quickest_journeys(links: DataFrame, folder: str) -> DataFrame:
    """Per ordered pair of different stops that links join: ``seconds`` of the quickest journey, and its fewest ``links``.

    ``links`` holds from_stop, to_stop and seconds, which are not negative. Every pass joins the journeys known so far
    end to end, which doubles the number of links that they may have, so a few passes cover the network. Each is written
    under ``folder``.
    """
    spark, pair = links.sparkSession, ["from_stop", "to_stop"]
    best = F.min(F.struct("seconds", "links")).alias("best")
    journeys = links.where("from_stop <> to_stop").select(*pair, "seconds", F.lit(1).alias("links"))
    before, step = None, 0
    while True:
        journeys.groupBy(*pair).agg(best).select(*pair, "best.*").write.parquet(f"{folder}/{step}")
        journeys, step = spark.read.parquet(f"{folder}/{step}"), step + 1
        # Passes only add pairs and lower (seconds, links), so equal sums mean that nothing changed.
        now = journeys.agg(F.count(F.lit(1)), F.sum("seconds"), F.sum("links")).first()
        if now == before:
            return journeys
        before = now
        onward = journeys.select(F.col("from_stop").alias("to_stop"), F.col("to_stop").alias("_end"), F.struct("seconds", "links").alias("_on"))
        joined = journeys.join(onward, "to_stop").where("from_stop <> _end")
        joined = joined.select("from_stop", "_end", F.col("seconds") + F.col("_on.seconds"), F.col("links") + F.col("_on.links"))
        journeys = journeys.union(joined)
