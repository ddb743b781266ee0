"""Periodic runs of words against a search by definition, on made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from transitpulse.llm import repeats


def _runs(words, least=6, times=4):
    """Every run by definition: a stretch with smallest period q that no neighbour extends."""
    n, found = len(words), set()
    for q in range(1, n // times + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(least, times * q):
                stretch = words[start : start + length]
                if not any(all(stretch[i] == stretch[i + d] for i in range(length - d)) for d in range(1, q)):
                    found.add((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _random_text(rng):
    words = [rng.choice("ab"[: rng.randint(1, 2)] + "cde"[: rng.randint(0, 3)]) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        block = [rng.choice("abcdef") for _ in range(rng.randint(1, 13))]
        words += (block * rng.randint(2, 9))[: rng.randint(1, 90)]
    return words


def test_runs_match_the_definition():
    rng = random.Random(7)
    for _ in range(400):
        words = _random_text(rng)
        numbers = np.array([ord(w) for w in words], dtype=np.int64)
        for least, times in ((6, 4), (2, 3)):
            assert [tuple(r) for r in repeats.find_runs(numbers, least, times).tolist()] == _runs(words, least, times), words
    with pytest.raises(ValueError):
        repeats.find_runs(np.zeros(5, dtype=np.int64), repeats=2)


def test_report_of_texts(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "one", "a a a a a a", "é é\té\né é é x", "to be or not " * 30, "w" * 100_000, "x y " * 60_000]
    texts += [" ".join(_random_text(rng)) for _ in range(40)]
    rows = [(i, t, 1, "taken") for i, t in enumerate(texts)] + [(None, "b b b b b b", 1, None), (None, "b b b b b b", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string").repartition(3)
    found = repeats.run_report(docs).collect()
    assert len(found) == len(rows) and sum(r.doc_id is None and r.n_runs == 1 for r in found) == 2
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in found:
        if row.doc_id is None or len(texts[row.doc_id] or "") > 10_000:
            continue
        words = (texts[row.doc_id] or "").split()
        runs = _runs(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        longest = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        exponent = 1000 * longest[1] // longest[2] if runs else None
        assert row[1:] == (
            len(runs), *longest, exponent, sha("".join("%d,%d,%d\n" % r for r in runs)),
            sha(" ".join(w for i, w in enumerate(words) if i not in dropped)),
        )
    long = next(r for r in found if r.doc_id == texts.index("x y " * 60_000))
    assert (long.start, long.length, long.period, long.collapsed_sha256) == (0, 120_000, 2, sha("x y"))
    assert repeats.run_report(docs.where("false")).count() == 0
