"""Repeating words against a search that tries every place and period, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from flowprofiler.llm import periodic


def plain_runs(words: list, least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least_length, least_repeats * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice((2, 5, 30))) for _ in range(rng.randint(0, 160))]
    for _ in range(rng.randint(0, 3) if len(words) > 10 else 0):
        start = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - start) // 2))
        for i in range(start, min(len(words), start + period * rng.randint(2, 9))):
            words[i] = words[start + (i - start) % period]
    return words


@pytest.mark.parametrize("least_length, least_repeats", [(24, 3), (6, 2), (2, 2)])
def test_runs(monkeypatch, least_length, least_repeats):
    monkeypatch.setattr(periodic, "POINTS_AT_ONCE", 50)  # many passes over the periods
    rng, hits = random.Random(least_length), 0
    for _ in range(400):
        words = made_up_words(rng)
        expected = plain_runs(words, least_length, least_repeats)
        assert [tuple(r) for r in periodic.find_runs(np.array(words, np.int32), least_length, least_repeats).tolist()] == expected
        hits += len(expected)
    assert hits > 100


def test_long_matches():
    """Lengths far beyond the cover, where only the sorted sample can tell."""
    words = np.tile(np.arange(700, dtype=np.int32), 9)
    words[4000] = 9999
    i, j = np.array([0, 5, 17, 3999]), np.array([700, 1405, 717, 4699])
    assert periodic.Matches(words).lengths(i, j).tolist() == [3300, 2595, 3283, 1]


def test_collapsed_documents(spark):
    rng = random.Random(9)
    texts = [None, "", " \t\n", "one", "ab " * 900, "x y z " * 30, "intro " + "a b c " * 20 + "end", "a b " * 12 + "a a b b " * 9]
    texts += [" ".join(f"w{x}" for x in made_up_words(rng)) for _ in range(60)] + [" ".join(f"w{i % 5000}" for i in range(40_000))]
    rows = [(i if i % 9 else None, t, "extra", [1]) for i, t in enumerate(texts)] + [(4, texts[4], "again", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs array<int>")
    found = periodic.collapse_runs(table).collect()
    assert len(found) == len(rows)
    described = [tuple(r) for r in periodic.describe_runs(periodic.collapse_runs(table)).collect()]
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words, 24, 3) if len(words) < 10_000 else [(0, 40_000, 5000)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert any(r["doc_id"] == doc_id and r["collapsed"] == kept.decode() and [tuple(x) for x in r["runs"]] == runs for r in found)
        top = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        listed = "".join(f"{s},{l},{p}\n" for s, l, p in runs).encode()
        exponent = 1000 * top[1] // top[2] if runs else None
        expected.append((doc_id, len(runs), *top, exponent, hashlib.sha256(listed).hexdigest(), hashlib.sha256(kept).hexdigest(), len(words)))
    assert sorted(described, key=repr) == sorted(expected, key=repr)
    assert periodic.describe_runs(periodic.collapse_runs(table.limit(0))).count() == 0
