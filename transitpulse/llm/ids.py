"""Ids of documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """``doc_id`` as a whole number. Rows without one get a key above 2**62 from a hash of their ``text``."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))
