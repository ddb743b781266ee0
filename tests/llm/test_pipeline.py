"""The corpus pipeline from end to end, on stored and on empty tables."""

import os

import pytest

import corpus_pipeline
from transitpulse.session import new_run_dir


def test_all_stages(spark, odd_dir):
    stored = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    found = corpus_pipeline.run(spark, odd_dir)
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    assert 0 < len(ids) < stored.count() and ids <= {r.doc_id for r in stored.select("doc_id").collect()}
    assert found.where("n_tokens <> size(token_ids) or n_tokens = 0 or decoded is null").count() == 0


@pytest.mark.parametrize("extra", [False, True])
def test_stages_over_empty_tables(spark, odd_dir, extra):
    folder = new_run_dir(spark, "empty-tables")
    for table in ("documents", "labels"):
        rows = spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet")).where("false")
        (rows.selectExpr("*", "1 as key") if extra else rows).write.parquet(f"{folder}/{table}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
