"""Texts reach Python in batches that stay small, however long the texts are."""

import pyarrow as pa
from pyspark.sql import functions as F

from transitpulse.llm import quality
from transitpulse.llm.batches import BATCH_CONF, map_texts


def _sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])


def test_long_texts_come_in_small_batches(spark):
    own = spark.newSession()
    rows = own.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = map_texts(rows, _sizes, "n long, size long").collect()
    assert sum(r.n for r in found) == 3000
    assert max(r.size for r in found) < 6 << 20


def test_a_limit_of_the_session_stays(spark):
    own = spark.newSession()
    own.conf.set(BATCH_CONF, "1m")
    map_texts(own.range(1), _sizes, "n long, size long")
    assert own.conf.get(BATCH_CONF) == "1m"


def test_document_steps_limit_their_batches(spark):
    own = spark.newSession()
    quality.with_counts(own.createDataFrame([(1, "some words")], "doc_id long, text string"))
    assert own.conf.get(BATCH_CONF, None) == "4m"
