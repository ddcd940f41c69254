"""Boilerplate lines, found as recurring templates in a tree of fixed depth.

A line's leaf is given by its number of words and its leading words, words with
digits counting as alike.  Within a leaf, the words of a line that are frequent
compared with its others make up a template, and the others are variable fields,
however large the corpus is.  Lines whose template recurs in many documents, and
is mostly fixed words, are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from flowprofiler.llm.textbytes import NOT_SPACE, find_words, mix, prefix_hashes, span_hashes, text_blocks
from flowprofiler.operators.joins import join_small

LEADING = 3  # leading words on a line's way to its leaf
_FIELD = np.uint64(1)  # stands for any word with a digit


def parse_lines(texts: DataFrame, words: bool) -> DataFrame:
    """``row``, ``line``, ``leaf`` and ``hash`` of every line with a word, and the hashes of its ``words`` if asked for.

    ``hash`` tells figures apart; in ``leaf`` and ``words`` all words with a digit are ``_FIELD``.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"], b"\n"):
                starts, ends, _ = find_words(data, offsets, NOT_SPACE)
                hashes = span_hashes(prefix_hashes(data), starts, ends)
                digits = np.r_[0, np.cumsum((data >= 48) & (data <= 57))]
                masked = np.where(digits[ends] > digits[starts], _FIELD, hashes)
                breaks = np.r_[0, np.cumsum(data == 10)]
                first = np.flatnonzero(np.r_[True, np.diff(breaks[starts]) > 0]) if len(starts) else np.zeros(0, np.int64)
                bounds = np.r_[first, len(starts)]
                size = np.diff(bounds).astype(np.uint64)
                leaf = size.copy()
                for j in range(LEADING):
                    leaf = mix(leaf ^ np.where(size > j, np.r_[masked, np.zeros(LEADING, np.uint64)][first + j], np.uint64(0)))
                place = np.arange(len(hashes)) - np.repeat(first, size.astype(np.int64))
                total = np.r_[np.uint64(0), np.cumsum(mix(hashes + place.astype(np.uint64)))]
                doc = np.searchsorted(offsets, starts[first], "right") - 1
                columns = [batch["row"].take(pa.array(doc + row)), pa.array((breaks[starts[first]] - breaks[offsets[doc]]).astype(np.int32)),
                           pa.array(leaf.view(np.int64)), pa.array(mix(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))]
                if words:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(masked.view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, ["row", "line", "leaf", "hash", "words"][: len(columns)])

    return texts.select("row", "text").mapInArrow(kernel, "row long, line int, leaf long, hash long" + ", words array<long>" * words)


def recurring_lines(texts: DataFrame, lines: DataFrame, least_documents: int, fixed_share: float) -> DataFrame:
    """Hashes of the lines with a template that occurs in at least ``least_documents`` documents.

    Which words of a line are fixed shows only in comparison: a common value of a
    variable field can be more frequent than a rare template's fixed words.  So a
    line is tried with several templates, its most frequent words down to each
    frequency, and its words at the places with the fewest different values.
    Words with a digit are never fixed, as rows of figures would all be alike;
    only a line that recurs word for word is a template with its figures.
    """
    once = lines.groupBy("row", "leaf").agg(F.lit(1).alias("one"))
    common = once.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= least_documents).select("leaf").checkpoint()
    distinct = join_small(parse_lines(texts, words=True), common, "leaf").groupBy("leaf", "hash").agg(F.count("*").alias("n"), F.first("words").alias("words")).checkpoint()
    places = distinct.select("leaf", "hash", "n", F.size("words").alias("size"), F.posexplode("words").alias("place", "word")).where(F.col("word") != int(_FIELD))
    counts = places.groupBy("leaf", "place", "word").agg(F.sum("n").alias("common")).checkpoint()
    values = counts.groupBy("leaf", "place").agg(F.count("*").alias("values"))
    counts = counts.where(F.col("common") >= least_documents).join(values, ["leaf", "place"]).checkpoint()
    # A candidate is a leaf and some words with their places; order does not matter to an exclusive or.
    line = W.Window.partitionBy("leaf", "hash")
    orders = [line.orderBy(F.desc("common")), line.orderBy("values")]
    tried = places.join(counts, ["leaf", "place", "word"]).withColumn("key", F.xxhash64("place", "word"))
    tried = tried.select("leaf", "hash", "size", *[F.struct(F.bit_xor("key").over(w).alias("template"), F.count("*").over(w).alias("fixed")).alias(f"by{i}") for i, w in enumerate(orders)])
    candidates = tried.select("leaf", "hash", "size", F.explode(F.array("by0", "by1")).alias("c"))
    named = candidates.where(F.col("c.fixed") >= fixed_share * F.col("size")).select("leaf", "hash", "c.template")
    verbatim = distinct.where(F.col("n") >= least_documents).select("leaf", "hash", F.col("hash").alias("template"))
    named = named.union(verbatim).distinct().checkpoint()
    used = lines.select("row", "hash").join(named.select("hash", "leaf", "template"), "hash").groupBy("leaf", "template", "row").agg(F.lit(1).alias("one"))
    recurring = used.groupBy("leaf", "template").agg(F.count("*").alias("n")).where(F.col("n") >= least_documents).select("leaf", "template").checkpoint()
    return named.join(recurring, ["leaf", "template"]).select("hash").distinct()


def drop_recurring_lines(documents: DataFrame, least_documents: int = 20, fixed_share: float = 0.7) -> DataFrame:
    """``documents`` with boilerplate lines cut from ``text``; adds ``n_lines`` and ``n_dropped``.

    A line goes if its template occurs in ``least_documents`` documents or more
    and at least ``fixed_share`` of its words are fixed and without digits, or if
    the line itself occurs in so many.  Lines without a word
    stay and are not counted.  A null text stays null.  Rows that repeat a whole
    row are treated alike, and count as one document.
    """
    rest = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    row = F.xxhash64("doc_id", "text")
    texts = documents.select(row.alias("row"), "text")
    lines = parse_lines(texts, words=False).checkpoint()
    recurring = recurring_lines(texts, lines, least_documents, fixed_share).checkpoint()
    gone = lines.join(recurring, "hash").groupBy("row").agg(F.collect_set("line").alias("_gone")).checkpoint()
    # The document travels in one column, so that none of its own can clash with those added here.
    marked = documents.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("document"), row.alias("row")).join(gone.hint("shuffle_hash"), "row", "left")
    text = F.col("document.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    worded = F.size(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
    return marked.select(
        *[F.when(F.col("_gone").isNull(), text).otherwise(kept).alias("text") if c == "text" else F.col(f"document.`{c}`") for c in rest],
        worded.cast("long").alias("n_lines"), F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder without its boilerplate lines."""
    return drop_recurring_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).select("doc_id", "n_lines", "n_dropped", "text")
