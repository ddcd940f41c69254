"""Language identification with bit-sliced Bloom filters of n-grams.

Every slot of a filter holds one bit per language, so one lookup of an n-gram
returns all languages that contain it.  A text's n-grams are looked up, the hits
are counted per language and corrected for the filter's false positives, and the
language with most hits is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from flowprofiler.llm.textbytes import LOWER, byte_table, text_blocks

SLICE = 8  # languages in one filter; more languages make more filters
LEARN_DOCUMENTS = 1000  # about so many documents of each language are learned from
_FACTORS = (0x9E3779B1, 0x85EBCA6B)

_FOLD = LOWER.copy()
_FOLD[byte_table((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))] = 0x20


def _grams(data: np.ndarray) -> np.ndarray:
    """Every four consecutive bytes as one number; A-Z count as a-z, and ASCII that is no letter as a space."""
    data = _FOLD[data].astype(np.uint32)
    return data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24 if len(data) > 3 else data[:0]


class LanguageFilters:
    """For each n-gram, the set of languages whose texts contain it."""

    def __init__(self, grams: np.ndarray, languages: np.ndarray, names: list[str]):
        self.names = names
        most = int(np.bincount(languages, minlength=1).max()) if len(languages) else 1
        self.shift = np.uint32(32 - max(12, min(26, (most * 12).bit_length())))
        self.slices = [np.zeros(1 << (32 - int(self.shift)), np.uint8) for _ in range(0, len(names), SLICE)]
        for i in range(len(names)):
            for slot in self._slots(grams[languages == i]):
                self.slices[i // SLICE][slot] |= 1 << i % SLICE
        fill = np.array([np.mean(self.slices[i // SLICE] >> i % SLICE & 1) for i in range(len(names))])
        self.false_share = fill ** len(_FACTORS)

    def _slots(self, grams: np.ndarray) -> list[np.ndarray]:
        return [(grams * np.uint32(f)) >> self.shift for f in _FACTORS]

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each document and language, the share of n-grams found there, less false positives."""
        slots = self._slots(_grams(data))
        first, last = offsets[:-1], np.maximum(offsets[1:] - 3, offsets[:-1])
        out = np.zeros((len(first), len(self.names)))
        for s, table in enumerate(self.slices):
            found = table[slots[0]]
            for slot in slots[1:]:
                found &= table[slot]
            for i in range(s * SLICE, min(len(self.names), (s + 1) * SLICE)):
                hits = np.zeros(len(data) + 1, np.int64)
                np.cumsum(found >> i % SLICE & 1, out=hits[1 : len(found) + 1])
                out[:, i] = hits[last] - hits[first]
        out /= np.maximum(last - first, 1)[:, None]
        return np.clip((out - self.false_share) / (1 - self.false_share), 0, 1)


def learn_languages(labelled: DataFrame, learn_documents: int = LEARN_DOCUMENTS, least_share: float = 0.004) -> LanguageFilters:
    """Filters learned from ``text`` and non-null ``lang``.

    About ``learn_documents`` whole documents of each language, chosen by a hash
    of their text, are enough for its common n-grams.  An n-gram belongs to a
    language if at least two of these, and ``least_share`` of them, contain it,
    so a foreign quotation does not count.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(counts)
    if not names:
        return LanguageFilters(np.zeros(0, np.uint32), np.zeros(0, np.int64), [])
    share = F.create_map(*[F.lit(x) for n in names for x in (n, int(1e6 * min(1.0, learn_documents / counts[n])))])[F.col("lang")]
    number = F.create_map(*[F.lit(x) for i, n in enumerate(names) for x in (n, i)])[F.col("lang")]
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch["language"].to_numpy()
            for row, data, offsets in text_blocks(batch["text"], b" "):
                grams = [np.unique(_grams(data[a:b])) for a, b in zip(offsets[:-1], offsets[1:])]
                keys = np.concatenate(grams).astype(np.int64) << 16 | np.repeat(language[row : row + len(grams)], [len(g) for g in grams])
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    grams = chosen.select("text", number.cast("long").alias("language")).mapInArrow(kernel, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    grams = grams.where("n >= 2").toArrow()
    keys, n = grams["key"].to_numpy(), grams["n"].to_numpy()
    language = keys & 0xFFFF
    learned = np.array([min(counts[x], learn_documents) for x in names])
    common = n >= least_share * learned[language]
    return LanguageFilters((keys[common] >> 16).astype(np.uint32), language[common], names)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``documents``, from the whole ``text`` alone, and drop the text.

    ``documents`` has a column besides ``text``, such as ``doc_id``, and may have any others.

    ``score`` is the share of the text's n-grams that the language contains.  A
    null text, a text without a letter, and any text if no language was learned
    give ``und`` with score 0.  Languages that tie go by name.
    """
    held = documents.sparkSession.sparkContext.broadcast(filters)
    rest = [c for c in documents.columns if c not in ("text", "lang_pred", "score")]

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = held.value
        names = pa.array([*filters.names, "und"])
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"], b" "):
                part = batch.slice(row, len(offsets) - 1)
                shares = np.c_[filters.shares(data, offsets), np.full(part.num_rows, -1.0 if filters.names else 0.0)]
                best = np.where(part["letters"].to_numpy(zero_copy_only=False), shares.argmax(axis=1), len(filters.names))
                score = np.maximum(shares[np.arange(len(best)), best], 0)
                yield pa.RecordBatch.from_arrays([part["document"], names.take(pa.array(best)), pa.array(score)], ["document", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("document"), "text", letters)
    schema = StructType([packed.schema["document"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return packed.mapInArrow(kernel, schema).select("document.*", "lang_pred", "score")


def held_out(parts: int) -> Column:
    """A fixed share, one of ``parts``, of the documents, told by their ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of the folder, learned from three quarters of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", F.coalesce(held_out(4), F.lit(False)))
    filters = learn_languages(documents.where("NOT held_out").select("lang", "text"))
    return identify_languages(documents.select("doc_id", "held_out", "text"), filters)
