"""Fill-in-the-middle texts: exact round trips and a plain version, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from flowprofiler.llm import infill


def plain_version(doc_id, text: str | None, seed: int, rate: int, suffix_first: int) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(lines[x]) for x in (slice(a), slice(a, b), slice(b, None)))
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [None, "", "\n", "\n\n\n", "no line end", "ends\n", "a <S", "b>\n<", "has <M> a mark\nitself", "é\r\n\U0001f600 x\n y\n", "long " * 9000]
    texts += ["".join(rng.choice("abé <P\n") for _ in range(rng.randint(1, 400))) for _ in range(80)]
    texts += ["".join(f"line {i} ü\n" for i in range(20_000))]
    return [(i if i != 12 else None, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[5], "x", 1), (3, texts[5], "x", 1)]


@pytest.mark.parametrize("frame_bytes, seed, rate, suffix_first", [(infill.FRAME_BYTES, 7, 100, 50), (40, 8, 70, 20)])
def test_infill(spark, rows, tmp_path, frame_bytes, seed, rate, suffix_first):
    documents = spark.createDataFrame(rows, "doc_id long, text string, frames string, marked int")
    infill.write_frames(documents, f"{tmp_path}/store", frame_bytes)
    found = infill.rearrange(spark.read.parquet(f"{tmp_path}/store"), seed, rate, suffix_first).withColumn("restored", infill.restored())
    expected = []
    for doc_id, text, *_ in rows:
        plain = plain_version(doc_id, text, seed, rate, suffix_first)
        expected.append((doc_id, *plain, hashlib.sha256(plain[-1].encode()).hexdigest(), text or ""))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert {r[2] for r in expected} == {"plain", "psm", "spm"}


def test_only_frames_with_a_cut_are_needed_to_find_it():
    text = "".join(f"{i}\n" for i in range(1000)).encode()
    frames = infill.cut_frames(text, 100)
    assert b"".join(content for _, content in frames) == text and len(frames) > 30
    stored = [{"lines_before": before, "chars_before": text.index(content), "payload": None} for before, content in frames]
    at = next(i for i, (before, _) in enumerate(frames) if before > 700) - 1
    stored[at]["payload"] = infill.zstandard.ZstdCompressor().compress(frames[at][1])
    assert infill.FramedText(stored).locate(700) == (at, frames[at][1].index(b"700\n"), text.index(b"700\n"))


def test_empty_table(spark, rows, tmp_path):
    documents = spark.createDataFrame(rows, "doc_id long, text string, a string, b int").where(F.lit(False))
    infill.write_frames(documents, f"{tmp_path}/store")
    assert infill.rearrange(spark.read.parquet(f"{tmp_path}/store")).count() == 0
