"""Long byte strings that occur more than once in a corpus, found with an index that grows in levels.

A full suffix array takes several times the corpus's size.  This one is sparse:
of the starts of every ``length``-byte string it keeps one, the *anchor*, chosen
by the string's content (the smallest hash of ``ANCHOR_BYTES`` bytes inside it).
Equal strings choose equal anchors wherever they lie, so two of them always meet.
Suffixes are sorted by the hash of the bytes that follow an anchor: equal ones
are neighbours, and two arrays are compared by one merge.

Documents come in batches.  A batch's array is merge-scanned against every level
of the index; levels of equal size then merge into one of twice the size, so any
suffix is rewritten only as often as the number of levels, the logarithm of the
number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprofiler.llm.textbytes import prefix_hashes, span_hashes, text_blocks
from flowprofiler.llm.workspace import Workspace
from flowprofiler.operators.joins import join_small

LENGTH = 400
ANCHOR_BYTES = 200
STRIDE = 16  # starts in a block, the unit between regions and single strings
_U = np.uint64


class SuffixIndex:
    """Sorted arrays of suffixes in levels of 1, 2, 4, ... batches."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.levels: list[tuple[int, DataFrame]] = []  # number of batches, suffixes and how often each occurs

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Add a batch with a column ``suffix``; returns those that repeat in it or occur in an earlier batch."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._sorted(a.union(b), F.sum("n"))))
        batch = self._sorted(suffixes, F.count("*"))
        met = batch.where("n > 1").select("suffix")
        for _, level in self.levels:
            met = met.union(batch.select("suffix").join(level.select("suffix"), "suffix"))
        self.levels.append((1, batch))
        return met

    def _sorted(self, suffixes: DataFrame, count) -> DataFrame:
        return self.workspace.keep(suffixes.groupBy("suffix").agg(count.alias("n")).sortWithinPartitions("suffix"))


def _regions(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of starts that share an anchor: first and last start, the anchor, and hashes of it and of all bytes covered."""
    hashes = prefix_hashes(data)
    starts = [np.arange(a, b - length + 1) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()) if b - a >= length]
    if not starts:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, _U),) * 2
    at = np.arange(len(data) - anchor + 1)
    least = span_hashes(hashes, at, at + anchor) & _U(0xFFFFFFFF00000000) | at.astype(_U)
    window, width = length - anchor + 1, 1
    while width < window:  # minimum over windows of doubling width
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.concatenate(starts)
    chosen = least[starts]
    edges = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (np.diff(starts) != 1), True])
    first, last = starts[edges[:-1]], starts[edges[1:] - 1]
    at = (chosen[edges[:-1]] & _U(0xFFFFFFFF)).astype(np.int64)
    return first, last, at, span_hashes(hashes, at, at + anchor), span_hashes(hashes, first, last + length)


_REGION = "row long, first int, last int, anchor int, suffix long, content long"


def _region_batch(rows: pa.Array, owner: np.ndarray, places: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    columns = [rows.take(pa.array(owner)), *(pa.array(p.astype(np.int32)) for p in places), *(pa.array(h.view(np.int64)) for h in hashes)]
    return pa.RecordBatch.from_arrays(columns, ["row", "first", "last", "anchor", "suffix", "content"])


def sample_suffixes(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """One row for each anchor of each text, with the first and last start that chose it."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                first, last, at, suffix, content = _regions(data, offsets, length, anchor)
                owner = np.searchsorted(offsets, first, "right") - 1
                yield _region_batch(batch["row"], owner + row, [x - offsets[owner] for x in (first, last, at)], [suffix, content])

    return texts.select("row", "text").mapInArrow(kernel, _REGION)


def split_regions(texts: DataFrame, length: int) -> DataFrame:
    """The open regions of ``texts`` in blocks of ``STRIDE`` starts, counted from the anchor.

    ``suffix`` now hashes the bytes that all strings of a full block share.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                hashes = prefix_hashes(np.frombuffer(batch["text"][i].as_buffer(), np.uint8))
                first, last, anchor = (batch["regions"][i].values.field(c).to_numpy().astype(np.int64) for c in ("first", "last", "anchor"))
                low, high = (first - anchor) // STRIDE, (last - anchor) // STRIDE
                n = high - low + 1
                anchor, first, last = (np.repeat(x, n) for x in (anchor, first, last))
                block = anchor + STRIDE * (np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
                first, last = np.maximum(first, block), np.minimum(last, block + STRIDE - 1)
                shared = span_hashes(hashes, block + STRIDE - 1, block + length)
                yield _region_batch(batch["row"], np.full(len(block), i), [first, last, anchor], [shared, span_hashes(hashes, first, last + length)])

    return texts.mapInArrow(kernel, _REGION)


def judge_regions(regions: DataFrame, repeated: DataFrame, workspace: Workspace) -> DataFrame:
    """Regions with a repeated suffix, and what is known of their strings.

    ``whole``: the region's bytes occur elsewhere, so all its strings repeat.
    ``open``: other regions with this suffix have other bytes, so their parts
    must be compared; of equal regions only one needs to be.
    """
    met = workspace.keep(regions.join(repeated, "suffix"))
    contents = met.groupBy("suffix", "content").agg(F.count("*").alias("n"), F.min(F.struct("row", "first")).alias("one"))
    contents = workspace.keep(contents)
    several = workspace.keep(contents.groupBy("suffix").agg(F.count("*").alias("_contents")).where("_contents > 1").select("suffix"))
    known = contents.join(several.withColumn("_open", F.lit(True)), "suffix", "left")
    known = workspace.keep(known.where("n > 1 OR _open").select("suffix", "content", (F.col("n") > 1).alias("whole"), F.when(F.col("_open"), F.col("one")).alias("one")))
    judged = met.join(known, ["suffix", "content"])
    return judged.select("row", "first", "last", "anchor", "whole", F.coalesce(F.struct("row", "first") == F.col("one"), F.lit(False)).alias("open"))


def hash_strings(texts: DataFrame, length: int) -> DataFrame:
    """``row``, ``start`` and hash of every string that starts in one of the texts' regions."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch["row"].to_pylist()):
                hashes = prefix_hashes(np.frombuffer(batch["text"][i].as_buffer(), np.uint8))
                first, last = (batch["regions"][i].values.field(c).to_numpy().astype(np.int64) for c in ("first", "last"))
                n = last - first + 1
                starts = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                found = span_hashes(hashes, starts, starts + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), row)), pa.array(starts.astype(np.int32)), pa.array(found)], ["row", "start", "string"])

    return texts.mapInArrow(kernel, "row long, start int, string long")


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """Remove the strings that start in the texts' regions: ``row``, ``n_removed``, ``n_spans``, and the bytes kept."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, kept = [], [], []
            for text, regions in zip(batch["text"], batch["regions"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                depth = np.bincount(regions.values.field("first").to_numpy(), minlength=len(data) + 1)
                depth -= np.bincount(regions.values.field("last").to_numpy() + length, minlength=len(data) + 1)
                removed = np.cumsum(depth)[:-1] > 0
                counts.append(int(removed.sum()))
                spans.append(int(np.count_nonzero(np.diff(np.r_[0, removed.view(np.int8)]) == 1)))
                kept.append(data[~removed].tobytes())
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(counts, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["row", "n_removed", "n_spans", "kept"])

    return texts.mapInArrow(kernel, "row long, n_removed long, n_spans long, kept binary")


def _with_regions(texts: DataFrame, regions: DataFrame) -> DataFrame:
    """Texts that have any of the regions, with all of theirs in a list; a text's list is no longer than the text."""
    lists = regions.groupBy("row").agg(F.collect_set(F.struct(*[c for c in regions.columns if c != "row"])).alias("regions"))
    return texts.select("row", "text").join(lists.hint("shuffle_hash"), "row")


def cut_repeats(documents: DataFrame, length: int = LENGTH, anchor: int = ANCHOR_BYTES, batches: int = 4) -> DataFrame:
    """The texts that hold a repeated string: ``row``, ``n_removed``, ``n_spans``, ``kept``.

    A byte is removed if it lies in a ``length``-byte string, inside one text,
    that also starts anywhere else in the corpus as it was given, in the same
    text too.  ``documents`` has ``row``, a long that equal texts may share only
    if they are copies of one row, and ``text`` in binary, not null.  Documents
    enter the index in ``batches`` batches; the result does not depend on how
    many.  A text shorter than ``length`` keeps all its bytes.
    """
    workspace = Workspace(documents.sparkSession)
    regions = workspace.keep(sample_suffixes(documents, length, anchor))
    index, repeated = SuffixIndex(workspace), None
    for batch in range(batches):
        met = index.add(regions.where(F.pmod("row", F.lit(batches)) == batch).select("suffix"))
        repeated = met if repeated is None else repeated.union(met)
    judged = workspace.keep(judge_regions(regions, workspace.keep(repeated.distinct()), workspace))
    marked = judged.where("whole OR open").select("row").distinct()
    texts = workspace.keep(join_small(documents.select("row", "text"), workspace.keep(marked), "row", "left_semi"))

    blocks = workspace.keep(split_regions(_with_regions(texts, judged.where("open").select("row", "first", "last", "anchor")), length))
    shared = blocks.groupBy("suffix").agg(F.count("*").alias("n")).where("n > 1").select("suffix")
    parts = workspace.keep(judge_regions(blocks, workspace.keep(shared), workspace))

    strings = workspace.keep(hash_strings(_with_regions(texts, parts.where("open").select("row", "first", "last")), length))
    twice = workspace.keep(strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string"))
    single = strings.join(twice, "string").select("row", F.col("start").alias("first"), F.col("start").alias("last"))
    whole = judged.union(parts).where("whole").select("row", "first", "last")
    cut = _cut(_with_regions(texts, whole.union(single)), length).checkpoint()
    workspace.clear()
    return cut


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of the folder: bytes, bytes removed as repeated, spans removed, and a digest of the rest."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", text.alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    cut = cut_repeats(documents.select("row", "text")).select("row", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept")).dropDuplicates(["row"])
    whole = documents.select("doc_id", "row", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256"))
    none = F.lit(0).cast("long")
    return whole.join(cut, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept", "sha256").alias("kept_sha256"),
    )
