"""SimHash near-duplicates: fingerprints within a few bits of each other, and their groups.

Pairs of close fingerprints are found by a generalised pigeonhole rule.  The 64
bits are split into partitions, correlated bits together, and each partition
gets a threshold of its own; if the thresholds sum to the allowed distance less
the number of partitions plus one, any two fingerprints within that distance
agree within the threshold in some partition.  A dynamic programme picks the
split and the thresholds with the least estimated work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprofiler.llm.components import connected_components
from flowprofiler.llm.textbytes import mix
from flowprofiler.operators.joins import join_small

PLAN_SAMPLE = 1500  # about so many fingerprints plan the split of the bits
_U = np.uint64


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of a whole text: each bit is the majority among its shingles' XXH64 hashes.

    A-Z count as a-z.  A shingle is ``shingle`` consecutive words joined by one
    space; a shorter text is one shingle, and a text without words has
    fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
    starts, ends = [0, *(p + 1 for p in spaces)], [*spaces, len(line)]
    ends = ends[shingle - 1 :] or ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 15):
        hashes = [xxhash.xxh64_intdigest(line[s:e], seed) for s, e in zip(starts[at : at + (1 << 15)], ends[at : at + (1 << 15)])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def add_fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the fingerprint, as a signed long, of every document."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(prints, _U).view(np.int64))], ["doc_id", "bits"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(kernel, f"doc_id {kind}, bits long")


@dataclass(frozen=True)
class Partition:
    """Some of the 64 bits, and how many of them may differ there."""

    mask: int
    threshold: int

    def variants(self) -> np.ndarray:
        """Masks to flip in a fingerprint to reach all values within the threshold."""
        bits = [1 << b for b in range(64) if self.mask >> b & 1]
        return np.array([sum(c) for k in range(self.threshold + 1) for c in combinations(bits, k)], _U)


def _group_bits(prints: np.ndarray, parts: int) -> list[int]:
    """Split the bits into near-equal groups of bits that tend to agree or to differ together."""
    bits = (prints[:, None] >> np.arange(64, dtype=_U) & _U(1)).astype(float)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits**2).mean(axis=0)) + 1e-9
    alike = np.abs((bits.T @ bits) / len(bits) / np.outer(spread, spread))
    left, masks = set(range(64)), []
    for part in range(parts):
        group = [max(left, key=lambda b: (alike[b, sorted(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < (64 * (part + 1)) // parts - (64 * part) // parts:
            group.append(max(left, key=lambda b: (alike[b, group].sum(), -b)))
            left.remove(group[-1])
        masks.append(sum(1 << b for b in group))
    return masks


def plan_partitions(prints: np.ndarray, total: int, distance: int) -> list[Partition]:
    """The split of the bits and its thresholds that find all close pairs with the least work.

    ``prints`` is a sample of the ``total`` distinct fingerprints.  Work is one
    unit for each pair to verify, estimated from the sample's own pairs but at
    least as for random bits, and a hundred for each key to shuffle.
    """
    a, b = np.triu_indices(len(prints), 1)
    differ = prints[a] ^ prints[b]
    best = (np.inf, [])
    for parts in range(1, distance + 2):
        budget = distance - parts + 1
        state = {0: (0.0, [])}  # threshold sum, shifted by one for each partition, to cost and thresholds
        for mask in _group_bits(prints, parts) if len(prints) > 1 else [((1 << 64 * (i + 1) // parts) - 1) >> (64 * i // parts) << (64 * i // parts) for i in range(parts)]:
            width = mask.bit_count()
            close = np.bincount(np.bitwise_count(differ & _U(mask)), minlength=65).cumsum()
            new: dict[int, tuple[float, list[Partition]]] = {}
            for t in range(-1, budget + parts):
                keys = sum(comb(width, k) for k in range(t + 1))
                chance = max(close[t] / max(1, len(differ)), keys / 2.0**width) if t >= 0 else 0.0
                cost = 100.0 * total * keys + total * total / 2.0 * chance * keys if t >= 0 else 0.0
                for so_far, (paid, chosen) in state.items():
                    at = so_far + t + 1
                    if at <= budget + parts and paid + cost < new.get(at, (np.inf,))[0]:
                        new[at] = (paid + cost, chosen + [Partition(mask, t)] * (t >= 0))
            state = new
        if state.get(budget + parts, (np.inf,))[0] < best[0]:
            best = state[budget + parts]
    return best[1]


def _link_crowd(prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join a large bucket's close fingerprints, one for each member at most.

    Each member is compared only with those no link has reached yet, so a dense
    crowd of thousands costs little more than its size.
    """
    left = np.unique(prints)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                yield at, left[near]
                queue.extend(left[near])
                left = left[~near]


def _link_buckets(keys: np.ndarray, prints: np.ndarray, distance: int, crowd: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that share a key; ``keys`` is sorted."""
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    sizes = np.diff(edges)
    ours, theirs = [np.zeros(0, _U)], [np.zeros(0, _U)]
    for start, size in zip(edges[:-1][sizes > crowd], sizes[sizes > crowd]):
        for at, near in _link_crowd(prints[start : start + size], distance):
            ours.append(np.full(len(near), at, _U))
            theirs.append(near)
    last = np.repeat(np.where(sizes > crowd, 0, edges[1:]), sizes)
    at = np.arange(len(keys))
    for step in range(1, crowd):
        at = at[at + step < last[at]]
        if not len(at):
            break
        near = at[(np.bitwise_count(prints[at] ^ prints[at + step]) <= distance) & (prints[at] != prints[at + step])]
        ours.append(prints[near])
        theirs.append(prints[near + step])
    return np.concatenate(ours), np.concatenate(theirs)


def close_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect every two distinct fingerprints within ``distance`` bits.

    ``prints`` has one column of distinct longs.  A crowd of mutually close
    fingerprints is joined by as many links as members, not by all its pairs;
    what is connected stays the same.
    """
    prints = prints.toDF("bits")
    total = prints.count()
    share = min(1.0, PLAN_SAMPLE / max(1, total))
    chosen = prints.where(F.pmod(F.xxhash64("bits"), F.lit(1 << 31)) < int(share * (1 << 31)))
    sample = np.sort(chosen.toPandas()["bits"].to_numpy(np.int64).view(_U))
    partitions = plan_partitions(sample, total, distance)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bits"].to_numpy().view(_U)
            for i, part in enumerate(partitions):
                flips = part.variants()
                for at in range(0, len(bits), max(1, 500_000 // len(flips))):
                    some = bits[at : at + max(1, 500_000 // len(flips))]
                    keys = mix(((some & _U(part.mask))[:, None] ^ flips).ravel() ^ _U(i * 0x9E3779B97F4A7C15 % (1 << 64)))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.repeat(some, len(flips)).view(np.int64))], ["key", "bits"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.zeros(0, np.int64), np.zeros(0, _U)

        def linked(keys, bits):
            ours, theirs = _link_buckets(keys, bits, distance)
            pairs = np.unique(np.stack([np.minimum(ours, theirs), np.maximum(ours, theirs)], axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, i].view(np.int64)) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            bits = np.concatenate([bits, batch["bits"].to_numpy().view(_U)])
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last bucket may go on in the next batch
            if cut:
                yield linked(keys[:cut], bits[:cut])
                keys, bits = keys[cut:], bits[cut:]
        yield linked(keys, bits)

    probes = prints.mapInArrow(probe, "key long, bits long")
    return probes.repartition("key").sortWithinPartitions("key").mapInArrow(verify, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` for every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  Exact copies share a fingerprint and are handled
    as one.  Null and wordless texts have fingerprint zero and are linked like
    any other.  An empty table gives an empty result.
    """
    marked = add_fingerprints(documents, shingle).checkpoint()
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("least")).checkpoint()
    groups = connected_components(close_links(prints.select("bits"), distance)).toDF("bits", "root")
    prints = prints.join(groups, "bits", "left").select("bits", "least", F.coalesce("root", "bits").alias("root")).checkpoint()
    smallest = prints.groupBy("root").agg(F.min("least").alias("component_id")).checkpoint()
    named = prints.join(smallest, "root").select("bits", "component_id").checkpoint()
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the folder."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``documents`` with one row, of the smallest ``doc_id``, of each near-duplicate group.

    Any ``doc_id`` counts as smaller than a null one.  Where rows repeat the
    ``doc_id`` and text that stay, one of them stays.
    """
    row = F.xxhash64(documents["doc_id"], documents["text"])
    ranked = documents.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", row.alias("row")).alias("doc_id"), "text")
    found = near_duplicates(ranked, shingle, distance).groupBy(F.col("doc_id.row").alias("_row")).agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("_first"), F.count("*").alias("_n"))
    gone = found.where("NOT _first OR _n > 1").checkpoint()
    kept = join_small(documents, gone.select("_row"), row == gone["_row"], "left_anti")
    repeated = gone.where("_first").select("_row").checkpoint()
    if repeated.isEmpty():
        return kept
    # Only repeated rows are moved to be compared.
    again = join_small(documents.select(F.struct(*documents.columns).alias("_document"), row.alias("_key")), repeated, F.col("_key") == F.col("_row"), "left_semi")
    return kept.union(again.groupBy("_key").agg(F.first("_document").alias("_document")).select("_document.*"))
