"""Benchmark decontamination: words of documents that repeat a benchmark item's passage.

Winnowing keeps, of every few consecutive word k-grams, the one with the
smallest hash.  A passage of ``span`` words shared by a document and an item has
the same k-grams in both, so both keep the same one: no shared passage is
missed.  Kept k-grams that meet are extended word by word to the shared run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprofiler.llm.textbytes import LOWER, HashTable, byte_table, find_words, prefix_hashes, run_hashes, span_hashes, text_blocks
from flowprofiler.operators.joins import join_small

LETTERS = ~byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
BLOCK_TEXT = 64 << 20  # bytes of benchmark text held by a task at a time
_U = np.uint64


def _padded_words(data: np.ndarray, offsets: np.ndarray, gap: int, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with a ``gap`` value between texts and ``edge`` of them at both ends.

    Also each text's first position, and one past the last text's.
    """
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets, LETTERS)
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    counts = np.diff(first)
    out = np.full(len(hashes) + len(counts) + 2 * edge, gap, _U)
    out[np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts) + edge] = hashes
    return out, first + np.arange(len(first)) + edge


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of hashes that are the smallest of some ``window`` consecutive ones."""
    n = len(grams) - window + 1
    if n < 1:
        return np.zeros(0, np.int64)
    least = grams[:n].copy()
    for j in range(1, window):
        np.minimum(least, grams[j : j + n], out=least)
    most = np.zeros(len(grams), _U)
    for j in range(window):
        np.maximum(most[j : j + n], least, out=most[j : j + n])
    return np.flatnonzero(most == grams)


class PassageIndex:
    """The fingerprints of some benchmark items, ready for matching with documents."""

    def __init__(self, names: list[str | None], texts: pa.Array, span: int, gram: int):
        self.span, self.gram = span, gram
        self.names = sorted({n for n in names if n is not None})
        number = {n: i for i, n in enumerate(self.names)} | {None: -1}
        blocks = list(text_blocks(texts, b" ", 1 << 62))
        self.words, first = _padded_words(blocks[0][1], blocks[0][2], 1, span) if blocks else (np.ones(2 * span, _U), np.full(1, span))
        lengths = np.diff(first) - 1
        self.owner = np.full(len(self.words), -1)
        self.owner[span : span + int(lengths.sum() + len(lengths))] = np.repeat([number[n] for n in names], lengths + 1)
        whole = np.repeat(lengths >= span, lengths + 1)
        at = winnow(run_hashes(self.words, gram), span - gram + 1)
        at = at[(at >= span) & (at < span + len(whole))]
        self.tables = {gram: self._table(run_hashes(self.words, gram), at[whole[at - span]])}
        self.short = {int(n): self._table(run_hashes(self.words, n), first[:-1][lengths == n]) for n in np.unique(lengths) if 0 < n < span}

    @staticmethod
    def _table(grams: np.ndarray, at: np.ndarray):
        """Distinct hashes, and the positions of each."""
        order = at[np.argsort(grams[at], kind="stable")]
        keys, first = np.unique(grams[order], return_index=True)
        return HashTable(keys), np.r_[first, len(order)], order

    @staticmethod
    def _meet(table, grams: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a document position and an item position with equal hashes, a bounded number at a time."""
        keys, first, order = table
        found = keys.find(grams[at])
        at, found = at[found >= 0], found[found >= 0]
        sizes = first[found + 1] - first[found]
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) >> 20)) + 1
        for some, rows, n in zip(np.split(at, cuts), np.split(found, cuts), np.split(sizes, cuts)):
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield np.repeat(some, n), order[np.repeat(first[rows], n) + inner]

    def match(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and item numbers of all runs of ``words`` that repeat an item's passage."""
        found = [(np.zeros(0, np.int64),) * 3]
        grams = run_hashes(words, self.gram)
        for ours, theirs in self._meet(self.tables[self.gram], grams, winnow(grams, self.span - self.gram + 1)):
            reach = []
            for step, at in ((-1, 0), (1, self.gram - 1)):
                same, far = np.ones(len(ours), bool), np.zeros(len(ours), np.int64)
                for j in range(1, self.span - self.gram + 1):
                    same &= words[ours + at + step * j] == self.words[theirs + at + step * j]
                    far += same
                reach.append(far)
            long = reach[0] + reach[1] + self.gram >= self.span
            found.append(((ours - reach[0])[long], (ours + self.gram + reach[1])[long], self.owner[theirs[long]]))
        for n, table in self.short.items():
            grams = run_hashes(words, n)
            for ours, theirs in self._meet(table, grams, np.arange(len(grams))):
                found.append((ours, ours + n, self.owner[theirs]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _scan(index, span: int, last: bool):
    """Kernel that adds one index's matches to those found before; the ``last`` one drops the text."""
    spans_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def lists(rows: np.ndarray, n: int, values: pa.Array, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32), values).cast(kind)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = index.value
        names = pa.array(passages.names, pa.string())
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"], b" "):
                n = len(offsets) - 1
                words, first = _padded_words(data, offsets, 0, span)
                start, end, item = passages.match(words)
                part = batch.slice(row, n)
                old = part["spans"].flatten()
                if len(old):
                    base = np.repeat(first[:-1], np.diff(part["spans"].offsets.to_numpy()))
                    start = np.r_[start, base + old.field("first").to_numpy()]
                    end = np.r_[end, base + old.field("last").to_numpy() + 1]
                    item = np.r_[item, np.full(len(old), -1)]
                doc = np.searchsorted(first, start, "right") - 1
                depth = np.bincount(start, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
                edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(depth) > 0]))
                low, high = edges[::2], edges[1::2]
                owner = np.searchsorted(first, low, "right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array((low - first[owner]).astype(np.int32)), pa.array((high - 1 - first[owner]).astype(np.int32))], ["first", "last"]
                )
                named = np.unique(np.stack([doc, item], axis=1)[item >= 0], axis=0)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.nulls(n, pa.string()) if last else part["text"], pa.array(np.diff(first) - 1),
                     lists(owner, n, spans, spans_type), part["items"], lists(named[:, 0], n, names.take(pa.array(named[:, 1])), pa.list_(pa.string()))],
                    ["doc_id", "text", "n_words", "spans", "items", "found"],
                )

    return kernel


def find_leaks(documents: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5) -> DataFrame:
    """Where each document repeats ``span`` or more consecutive words of a benchmark item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Case of A-Z, punctuation and spacing do not count.  An item of
    fewer words matches as a whole; null texts and texts without a word match
    nothing.  Returns ``doc_id``, ``n_words``, ``spans`` (first and last word of
    each repeated stretch, numbered from 0) and ``items`` (ids, as strings, of
    the items repeated; an item whose id is null is matched but not named).

    Items are held in blocks of bounded size, as many as the benchmark needs,
    and every document meets every block.
    """
    spark = documents.sparkSession
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_TEXT
    kind = documents.schema["doc_id"].dataType.simpleString()
    empty = "CAST(array() AS array<struct<first: int, last: int>>) AS spans", "CAST(array() AS array<string>) AS items"
    rows = documents.selectExpr("doc_id", "text", *empty)
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        index = spark.sparkContext.broadcast(PassageIndex(held["item"].to_pylist(), held["text"], span, gram))
        rows = rows.select("doc_id", "text", "spans", "items").mapInArrow(
            _scan(index, span, last=block == blocks - 1),
            f"doc_id {kind}, text string, n_words long, spans array<struct<first: int, last: int>>, items array<string>, found array<string>",
        ).withColumn("items", F.array_union("items", "found"))
    return rows.select("doc_id", "n_words", "spans", "items")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of the folder: words, words repeated from ``benchmark``, and the items repeated."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    leaks = find_leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    return leaks.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that repeat a passage of a benchmark item, whatever their ``doc_id``."""
    row = F.xxhash64(documents["doc_id"], documents["text"])
    leaks = find_leaks(documents.select(row.alias("doc_id"), "text"), benchmark)
    leaked = leaks.where("size(spans) > 0").select(F.col("doc_id").alias("_row")).distinct().checkpoint()
    return join_small(documents, leaked, row == leaked["_row"], "left_anti")
