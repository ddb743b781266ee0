"""Exact deduplication against grouping in plain Python, with a text that a third of the rows share."""

import hashlib
import io
import random
from contextlib import redirect_stdout

import pytest

from transitpulse.llm import copies

SCHEMA = "doc_id long, text string, keep_id int, text_sha256 string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ["Hot text", "hot TEXT", None, "", "É", "é", "ß", "w " * 20_000] + [f"Text {i // 2}" for i in range(60)]
    found = [(i, rng.choice(texts[:2] if rng.random() < 0.4 else texts), i, "taken") for i in range(2000)]
    return found + found[:5] + [(None, "hot text", 1, None), (None, "only here", 1, None), (None, "only here", 2, None)]


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("share", [0.001, 0.05, 0.5])
def test_copies_match_plain_grouping(spark, rows, share):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(_lower(text), []).append(i)
    expected = []
    for i, text, *_ in rows:
        group = groups[_lower(text)]
        keep = max((j for j in group if j is not None), default=None)
        expected.append((i, keep, len(group), i == keep, hashlib.sha256(_lower(text).encode()).hexdigest()))
    found = [tuple(r) for r in copies.mark_copies(docs, share).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    stay = [r for r, e in zip(rows, expected) if e[3]]
    assert sorted(map(tuple, copies.without_copies(docs, share).collect()), key=repr) == sorted(stay, key=repr)


def test_only_truly_frequent_texts_are_broadcast(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).select("doc_id", copies.text_digest().alias("text_sha256"))
    found = {r.text_sha256: r.group_size for r in copies.frequent_texts(docs, 0.1).collect()}
    assert found == {hashlib.sha256(b"hot text").hexdigest(): sum(_lower(t) == "hot text" for _, t, *_ in rows)}


def test_no_rows_and_no_python_workers(spark, rows):
    none = spark.createDataFrame([], SCHEMA)
    assert copies.mark_copies(none).count() == 0 == copies.without_copies(none).count()
    printed = io.StringIO()
    with redirect_stdout(printed):
        copies.without_copies(spark.createDataFrame(rows[:9], SCHEMA)).explain()
    assert not any(word in printed.getvalue() for word in ("Arrow", "Pandas", "PythonUDF"))
