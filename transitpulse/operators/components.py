"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """node, component: the smallest node reachable over ``links`` (long columns a and b).

    Only nodes of ``links`` are returned. Each pass hangs every node's larger
    neighbours, then its smaller ones, on the smallest node that it sees, until
    nothing changes; the number of passes grows with the logarithm of the
    longest chain. Only minima are grouped, so a node may have any number of
    links. Every pass is written under ``folder``, which cuts its lineage.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before, step = None, 0
    while True:
        path = f"{folder}/pass-{step}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            hung = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return hung.union(edges.select("v", "v").distinct())
        before, step = now, step + 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least).distinct()
