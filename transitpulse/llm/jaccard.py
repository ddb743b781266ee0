"""Exact Jaccard join of documents over their word shingles, as a metric-space join.

Two documents link when their shingle sets are at least ``alike`` (a fraction)
similar. Every text is read whole; the join runs on set digests and shingles:

1. Equal sets become one class, so copies cost one small row each.
2. The pivots are single shingles in one global order, rare ones first. The
   region of a pivot holds the documents that have it near the start of their
   own order. A partner within the distance can skip only so many shingles, so
   the triangle inequality bounds how many further regions a document is copied
   into, and two linked documents always meet in the region of the first
   shingle that they share.
3. Inside each region, all documents are first compared with one of them. What
   links is one component from then on. The region then joins itself again, but
   only across components. A large group of near copies is thus joined in as
   many comparisons as it has members.
4. Before two sets are compared, their distances to fixed parts of the shingle
   space must allow a link (the triangle inequality once more). All bounds are
   safe: no link is lost.

Defined results: null and empty texts have an empty set and link with nothing;
texts with fewer words than a shingle are one shingle; rows of one id count as
one document; a null id has no component; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.llm.batches import in_slices, map_texts
from transitpulse.llm.ids import document_key
from transitpulse.llm.tallies import seen, tally
from transitpulse.llm.words import mix, shingle_set
from transitpulse.operators.components import connected_components
from transitpulse.session import new_run_dir, table_path

PARTS = 64  # fixed parts of the shingle space whose counts bound a distance
SKETCH_BITS = 20  # buckets of the shingle frequencies that set the pivots' order
FILTER_BITS = 23  # bits of the filter for documents whose sets are needed

_U64 = np.uint64


def _bodies(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def _bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> _U64(64 - bits)).astype(np.int64)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([v.size for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(kind.to_pandas_dtype()), kind))


def _frequency_levels(bodies: DataFrame, width: int) -> np.ndarray:
    """A coarse frequency of every shingle, by bucket, over all documents."""

    def buckets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text in batch["text"]:
            yield _bucket(shingle_set(text.as_py(), width), SKETCH_BITS)

    return np.minimum(np.log2(tally(bodies, buckets, SKETCH_BITS) + 1.0) * 4, 255).astype(np.uint8)


def _signatures(bodies: DataFrame, width: int, alike: Fraction, levels: np.ndarray) -> DataFrame:
    """Per document: the size and digest of its set, its counts by part, and the pivots of its regions in order."""
    shared = bodies.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, digests, parts, pivots = [], [], [], []
            for text in batch["text"]:
                found = shingle_set(text.as_py(), width)
                n = found.size
                level = shared.value[_bucket(found, SKETCH_BITS)].astype(np.uint64)
                order = np.argsort((level << _U64(56)) | (found >> _U64(8)), kind="stable")
                skipped = n - -(-alike.numerator * n // alike.denominator)  # by any partner, at most
                sizes.append(n)
                digests.append(mix(found).sum(dtype=np.uint64).tobytes() + mix(~found).sum(dtype=np.uint64).tobytes())
                parts.append(np.bincount((found & _U64(PARTS - 1)).astype(np.int64), minlength=PARTS))
                pivots.append(found[order[: skipped + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 _lists(parts, pa.int32()), _lists(pivots, pa.int64())],
                ["doc_id", "n", "digest", "parts", "pivots"],
            )

    return map_texts(bodies, run, "doc_id long, n long, digest binary, parts array<int>, pivots array<long>")


def _linked(common: Column, size_a: Column, size_b: Column, alike: Fraction) -> Column:
    return common * alike.denominator >= (size_a + size_b - common) * alike.numerator


def _may_meet(alike: Fraction) -> Column:
    """Whether rows a and b of a region can link, if its pivot is the first shingle that they share."""
    return _linked(F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos")), F.col("a.n"), F.col("b.n"), alike)


def _links(pairs: DataFrame, signatures: DataFrame, bodies: DataFrame, width: int, alike: Fraction, folder: str) -> DataFrame:
    """Those of the distinct pairs (a, b) whose sets are alike; written under ``folder``."""
    spark = pairs.sparkSession
    parts = signatures.select("doc_id", "n", "parts").dropDuplicates(["doc_id"])
    side = lambda x: parts.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("parts").alias(f"parts_{x}"))
    apart = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda t, x: t + x)
    near = _linked((F.col("n_a") + F.col("n_b") - apart) / 2, F.col("n_a"), F.col("n_b"), alike)
    pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(near).select("a", "b").write.parquet(f"{folder}/near")
    pairs = spark.read.parquet(f"{folder}/near")

    # Sets are taken from the texts again, of the documents in these pairs (and of the few that share their bits).
    hashed = lambda ids: _bucket(mix(ids.astype(np.uint64)), FILTER_BITS)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    wanted = np.packbits(seen(ids, lambda batch: iter([hashed(batch["doc_id"].to_numpy())]), FILTER_BITS))
    shared = spark.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            batch = batch.filter(batch["doc_id"].is_valid())
            bits = hashed(batch["doc_id"].to_numpy())
            batch = batch.filter(pa.array((shared.value[bits >> 3] >> (7 - (bits & 7)) & 1).astype(bool)))
            sets = [shingle_set(text.as_py(), width).view(np.int64) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(sets, pa.int64())], ["doc_id", "found"])

    map_texts(bodies, run, "doc_id long, found array<long>").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets").dropDuplicates(["doc_id"])
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("found").alias(f"found_{x}"))
    common = F.size(F.array_intersect("found_a", "found_b"))
    alike_sets = _linked(common, F.size("found_a"), F.size("found_b"), alike)
    pairs.join(side("a"), "a").join(side("b"), "b").where(alike_sets).select("a", "b").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def _main_components(held: DataFrame) -> DataFrame:
    """The largest component of every pivot, of equally large ones the one with the largest id, and their number.

    Both sides of a join compute this, so it must not depend on the order of rows.
    """
    largest = F.max_by("component", F.struct("size", "component"))
    return held.groupBy("pivot").agg(largest.alias("main"), F.count("*").alias("components"))


def similar_groups(docs: DataFrame, width: int = 5, alike: Fraction = Fraction(4, 5)) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id reachable over links) of every document."""
    spark = docs.sparkSession
    run = new_run_dir(spark, "similar-groups")
    bodies = _bodies(docs)
    _signatures(bodies, width, alike, _frequency_levels(bodies, width)).write.parquet(f"{run}/signatures")
    signatures = spark.read.parquet(f"{run}/signatures")

    classes = signatures.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("doc"))
    first = signatures.join(classes.select(F.col("doc").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
    rows = first.select(F.col("doc_id").alias("doc"), "n", F.posexplode("pivots").alias("pos", "pivot"))
    # Of two linked documents, one has skipped no more than this share before they meet.
    core = F.col("pos") * (alike.denominator + alike.numerator) <= F.col("n") * (alike.denominator - alike.numerator)
    rows = rows.withColumn("core", core)
    regions = rows.groupBy("pivot").agg(F.count("*").alias("size"), F.min(F.when(F.col("core"), F.struct("doc", "n", "pos"))).alias("centre"))
    rows.join(regions.where("size > 1 and centre is not null").select("pivot", "centre"), "pivot").write.parquet(f"{run}/regions")
    regions = spark.read.parquet(f"{run}/regions")

    near_centre = _linked(
        F.least(F.col("n") - F.col("pos"), F.col("centre.n") - F.col("centre.pos")), F.col("n"), F.col("centre.n"), alike
    )
    stars = regions.where(near_centre & (F.col("doc") != F.col("centre.doc"))).select(
        F.least("doc", "centre.doc").alias("a"), F.greatest("doc", "centre.doc").alias("b")
    )
    links = _links(stars, signatures, bodies, width, alike, f"{run}/centres")
    known = connected_components(links, f"{run}/centres/components")

    placed = regions.drop("centre").join(known.withColumnRenamed("node", "doc"), "doc", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc"))
    held = placed.groupBy("pivot", "component").agg(F.count("*").alias("size"))
    open_rows = placed.join(_main_components(held).where("components > 1").select("pivot", "main"), "pivot")
    outside = open_rows.where("component <> main")
    across = (
        (F.col("a.pivot") == F.col("b.pivot"))
        & (F.col("a.component") != F.col("b.component"))
        & (F.col("a.core") | F.col("b.core"))
        & ((F.col("b.component") == F.col("b.main")) | (F.col("a.doc") < F.col("b.doc")))
        & _may_meet(alike)
    )
    rest = outside.alias("a").join(open_rows.alias("b"), across)
    rest = rest.select(F.least("a.doc", "b.doc").alias("a"), F.greatest("a.doc", "b.doc").alias("b"))
    more = _links(rest, signatures, bodies, width, alike, f"{run}/rest")
    known = connected_components(links.union(more), f"{run}/rest/components")

    named = classes.join(known.withColumnRenamed("node", "doc"), "doc", "left").select(
        "digest", F.coalesce("component", "doc").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signatures.join(named, "digest", "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def document_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are at least 90 percent alike."""
    return similar_groups(spark.read.parquet(table_path(base_dir, "documents")), 3, Fraction(9, 10))


def one_of_each_group(docs: DataFrame, width: int = 5, alike: Fraction = Fraction(4, 5)) -> DataFrame:
    """The documents without near copies: of every group, the one with the smallest id stays.

    Documents without an id are compared too, and come after those with one; equal texts among them are one document.
    """
    groups = similar_groups(docs.select(document_key().alias("doc_id"), "text"), width, alike)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    keyed = docs.select(document_key().alias("key"), F.struct(*docs.columns).alias("document"))
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("document.*")
