"""Language-model scores of whole texts by context-tree weighting.

A text is coded byte by byte, each byte as eight binary decisions.  For every
decision there is an estimate at each context length from none to ``DEPTH``
preceding bytes, from the counts of zeros and ones seen there (Krichevsky and
Trofimov's estimator).  Context-tree weighting mixes all lengths, each weighted
by how well it and its longer contexts have coded the training texts.

The counts grow with the corpus, but what a byte costs depends only on it and its
context.  So each distinct context and byte is priced once, and texts are scored
by adding prices.  One pass over the texts adds the most frequent ones, which every
task holds; the others are joined.  Next to that score stands a plain word-frequency
baseline.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprofiler.llm.language import held_out
from flowprofiler.llm.textbytes import LOWER, NOT_SPACE, HashTable, find_words, prefix_hashes, span_hashes, text_blocks

DEPTH = 5  # preceding bytes in the longest context
COMMON_EVENTS = 4_000_000  # most bytes in context whose prices every task holds; all others are joined
COMMON_WORDS = 2_000_000  # most words whose counts every task holds; all others are joined
_U = np.uint64
_PAD = b"\0" * DEPTH
_FOLD = np.where(NOT_SPACE, LOWER, 0x20).astype(np.uint8)


def _events(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its context as one number, and each document's first event.

    A-Z count as a-z, and all white space as spaces, as they do for words.

    ``data`` has ``_PAD`` after every text.  Contexts do not reach over a text's
    start, and the end of a text is an event of its own, a zero byte.
    """
    padded = np.r_[np.zeros(DEPTH, np.uint8), _FOLD[data]].astype(_U)
    codes = padded[: len(data)].copy()
    for j in range(1, DEPTH + 1):
        codes <<= _U(8)
        codes |= padded[j : j + len(data)]
    real = np.ones(len(data), bool)
    for j in range(1, DEPTH):
        real[offsets[1:] - j] = False
    return codes[real], offsets - np.arange(len(offsets)) * (DEPTH - 1)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z as a-z, and each document's first word."""
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets, NOT_SPACE)
    return span_hashes(prefix_hashes(data), starts, ends), first


def _tally(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often (or with what total count) each occurs."""
    if counts is None:
        values = np.sort(values)
    else:
        order = np.argsort(values)
        values, counts = values[order], counts[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    total = np.diff(np.r_[first, len(values)]) if counts is None else np.add.reduceat(counts, first) if len(first) else counts
    return values[first], total.astype(np.int64)


class _Tallies:
    """Totals over a task's batches, merged whenever they grow long."""

    def __init__(self, most: int = 1_000_000):
        self.most, self.parts, self.size, self.merged = most, [], 0, 0

    def add(self, values: np.ndarray) -> None:
        self.parts.append(_tally(values))
        self.size += len(self.parts[-1][0])
        if self.size > self.merged + self.most:
            self.parts = [self.total()]
            self.size = self.merged = len(self.parts[0][0])

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        values, counts = zip(*self.parts) if self.parts else ([np.zeros(0, _U)], [np.zeros(0, np.int64)])
        return _tally(np.concatenate(values), np.concatenate(counts))


def count_corpus(documents: DataFrame) -> DataFrame:
    """Rows ``is_word``, ``key``, ``learned``, ``seen``: counts of words and byte events over all texts.

    ``learned`` counts training documents only, those with ``learn`` true.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {(word, learn): _Tallies() for word in (True, False) for learn in (True, False)}
        for batch in batches:
            learns = batch["learn"].to_numpy(zero_copy_only=False)
            for is_word, end, split in ((True, b" ", _words), (False, _PAD, _events)):
                for row, data, offsets in text_blocks(batch["text"], end):
                    values, first = split(data, offsets)
                    mine = np.repeat(learns[row : row + len(offsets) - 1], np.diff(first))
                    tallies[is_word, True].add(values[mine])
                    tallies[is_word, False].add(values[~mine])
        for (word, learn), tally in tallies.items():
            keys, counts = tally.total()
            for at in range(0, len(keys), 200_000):
                n = counts[at : at + 200_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), word)), pa.array(keys[at : at + 200_000].view(np.int64)), pa.array(n if learn else n * 0), pa.array(n)],
                    ["is_word", "key", "learned", "seen"])

    rows = documents.select("text", "learn").mapInArrow(kernel, "is_word boolean, key long, learned long, seen long")
    return rows.groupBy("is_word", "key").agg(F.sum("learned").alias("learned"), F.sum("seen").alias("seen"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - sum(np.log(x + k) for k in range(8))


def estimator(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that Krichevsky and Trofimov's estimator gives such counts, in any one order."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class _Level:
    """The nodes of one context length: counts, weighted probability, and the weight of their own estimate."""

    def __init__(self, keys: np.ndarray, ones_zeros: np.ndarray, below: np.ndarray | None):
        self.keys, self.where = np.unique(keys, return_inverse=True)
        total = lambda values: np.bincount(self.where, values, len(self.keys))
        self.counts = np.stack([total(ones_zeros[:, 0]), total(ones_zeros[:, 1])], axis=1)
        own = estimator(self.counts[:, 0], self.counts[:, 1])
        self.weighted = own if below is None else np.logaddexp(own, total(below)) - np.log(2)
        self.own_share = np.exp(np.minimum(own - np.log(2) - self.weighted, 0)) if below is not None else np.ones(len(own))


def _nodes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each event's eight decisions: the node, context and bits decided so far, and the bit."""
    byte, step = (codes & _U(255))[:, None], np.arange(8, dtype=_U)
    return (codes >> _U(8) << _U(8))[:, None] | _U(1) << step | byte >> (_U(8) - step), byte >> (_U(7) - step) & _U(1)


def _shorter(keys: np.ndarray, depth: int) -> np.ndarray:
    """Nodes with their contexts cut to the last ``depth`` bytes."""
    return keys & _U((1 << 8 * (depth + 1)) - 1)


def _long_levels(codes: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, dict[int, _Level]]:
    """Levels from ``DEPTH`` to two bytes of context, and each event's bits."""
    nodes, bits = _nodes(codes)
    counts = np.stack([np.where(bits == b, learned[:, None], 0).ravel() for b in (0, 1)], axis=1)
    levels = {DEPTH: _Level(nodes.ravel(), counts, None)}
    for depth in range(DEPTH - 1, 1, -1):
        above = levels[depth + 1]
        levels[depth] = _Level(_shorter(above.keys, depth), above.counts, above.weighted)
    return bits, levels


def _whole_partition(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(list(batches), pa.schema([(name, pa.int64()) for name in ("key", "learned", "seen")]))
    return table["key"].to_numpy().view(_U), table["learned"].to_numpy(), table["seen"].to_numpy()


def price_events(events: DataFrame) -> DataFrame:
    """``key``, ``seen`` and ``price``, the log10 probability of the byte in its context, for every event.

    Events that share their last two context bytes are priced in one task.  Only
    the sums for contexts of one byte, at most 65,280 rows, pass through the
    driver, which works out the two shortest lengths for all tasks.
    """
    events = events.select("key", "learned", "seen").repartition(F.shiftright("key", 8).bitwiseAND(0xFFFF))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, learned, _ = _whole_partition(batches)
        if len(codes):
            level = _long_levels(codes, learned)[1][2]
            top = _Level(_shorter(level.keys, 1), level.counts, None)
            below = np.bincount(top.where, level.weighted, len(top.keys))
            yield pa.RecordBatch.from_arrays([pa.array(top.keys.view(np.int64)), *map(pa.array, (*top.counts.T, below))], ["node", "zeros", "ones", "below"])

    sums = events.mapInArrow(summarize, "node long, zeros double, ones double, below double").groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).toArrow()
    node, zeros, ones, below = (c.to_numpy() for c in sums.columns)
    one = _Level(node.view(_U), np.stack([zeros, ones], axis=1), below)
    none = _Level(_shorter(one.keys, 0), one.counts, one.weighted)
    short = {depth: (level.keys, level.counts, level.own_share) for depth, level in ((1, one), (0, none))}

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, learned, seen = _whole_partition(batches)
        if not len(codes):
            return
        bits, levels = _long_levels(codes, learned)
        nodes, bits = _nodes(codes)[0].ravel(), bits.ravel().astype(np.int64)
        mixed = np.full(len(nodes), 0.5)
        for depth in range(DEPTH, -1, -1):
            keys, counts, own = short[depth] if depth < 2 else (levels[depth].keys, levels[depth].counts, levels[depth].own_share)
            at = np.searchsorted(keys, _shorter(nodes, depth))
            total = counts[at].sum(axis=1)
            here = (counts[at, bits] + 0.5) / (total + 1)
            # A context that training never reached has nothing to add to the shorter ones.
            deeper = longer_seen if depth < DEPTH else np.zeros(len(nodes), bool)
            mixed = np.where(deeper, own[at] * here + (1 - own[at]) * mixed, here)
            longer_seen = total > 0
        total = np.log10(mixed).reshape(-1, 8).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(seen), pa.array(total)], ["key", "seen", "price"])

    return events.mapInArrow(price, "key long, seen long, price double")


def _common_events(prices: DataFrame) -> int:
    """The least power of two such that at most ``COMMON_EVENTS`` events were seen so often."""
    sizes = dict(prices.groupBy((F.length(F.bin("seen")) - 1).alias("power")).count().collect())
    power, held = max(sizes, default=0) + 1, 0
    while power > 0 and held + sizes.get(power - 1, 0) <= COMMON_EVENTS:
        power -= 1
        held += sizes.get(power, 0)
    return 1 << power


class _Sums:
    """Per text of a batch, sums over the keys of a held table, and the keys that it does not hold."""

    def __init__(self):
        self.sums, self.missing, self.ends = [], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]

    def add(self, keys: np.ndarray, rows: np.ndarray, first: np.ndarray, *values: np.ndarray) -> None:
        """``rows`` holds each key's row in the table, or -1; ``first`` each text's first key."""
        running = lambda v: np.r_[0, np.cumsum(v)][first]
        self.sums.append([np.diff(running(v)) for v in values])
        self.missing.append(keys[rows < 0].view(np.int64))
        self.ends.append(self.ends[-1][-1] + running(rows < 0)[1:])

    def columns(self) -> list[pa.Array]:
        """The sums, and the list of missing keys."""
        sums = [np.concatenate(v) for v in zip(*self.sums)]
        lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate(self.ends)), pa.array(np.concatenate(self.missing)))
        return [*map(pa.array, sums), lists.cast(pa.list_(pa.int64()))]


def _add_common(documents: DataFrame, prices: pa.Table, words: pa.Table) -> DataFrame:
    """Each text's sums over the given events and words, and lists of its other ones."""
    context = documents.sparkSession.sparkContext
    held = [
        context.broadcast((HashTable(t["key"].to_numpy().view(_U)), np.r_[t[value].to_numpy(), 0]))
        for t, value in ((prices, "price"), (words, "learned"))
    ]

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (events, price), (known_words, counts) = (h.value for h in held)
        for batch in filter(len, batches):
            by_event, by_word = _Sums(), _Sums()
            for _, data, offsets in text_blocks(batch["text"], _PAD):
                codes, first = _events(data, offsets)
                at = events.find(codes)
                by_event.add(codes, at, first, price[at])
            for _, data, offsets in text_blocks(batch["text"], b" "):
                hashes, first = _words(data, offsets)
                at = known_words.find(hashes)
                learned = counts[at]
                by_word.add(hashes, at, first, np.ones(len(at), np.int64), (learned > 0).astype(np.int64), np.log10(learned + 1.0))
            columns = [batch["doc_id"], *by_event.columns(), *by_word.columns()]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "rare_events", "n_words", "known", "logs", "rare_words"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        kernel, f"doc_id {kind}, score double, rare_events array<long>, n_words long, known long, logs double, rare_words array<long>"
    )


def score_documents(documents: DataFrame) -> DataFrame:
    """Score every whole text by a model of the documents with ``learn`` true.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those met
    in training), ``train_tokens``, ``base_score`` (log10 probability by word
    frequency, one added to every count) and ``score`` (log10 probability by the
    weighted context tree).  A null text is empty and still has its end.  Without
    training documents every decision is even.
    """
    counts = count_corpus(documents).checkpoint()
    events, words = counts.where("NOT is_word"), counts.where("is_word").drop("is_word")
    ends = documents.where("learn").count()
    seen, total, distinct = (n or 0 for n in words.agg(F.sum("seen"), F.sum("learned"), F.count_if(F.col("learned") > 0)).first())
    total, distinct = total + ends, distinct + (ends > 0)

    prices = price_events(events).checkpoint()
    least = _common_events(prices)
    # No more than COMMON_WORDS words can each make up so large a part of all words.
    common = words.where(F.col("seen") * COMMON_WORDS >= seen).select("key", "learned").toArrow()
    scored = _add_common(documents, prices.where(F.col("seen") >= least).select("key", "price").toArrow(), common).checkpoint()
    scored = scored.withColumn("_row", F.monotonically_increasing_id())

    def joined(keys: str, table: DataFrame, *sums: Column) -> DataFrame:
        return scored.select("_row", F.explode(keys).alias("key")).join(table, "key").groupBy("_row").agg(*sums)

    rare_events = joined("rare_events", prices.where(F.col("seen") < least), F.sum("price").alias("_price"))
    rare_words = joined("rare_words", words.where("learned > 0"), F.count("*").alias("_known"), F.sum(F.log10(F.col("learned") + 1.0)).alias("_logs"))
    tokens = F.col("n_words") + 1
    return scored.join(rare_events, "_row", "left").join(rare_words, "_row", "left").select(
        "doc_id", tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("_logs", F.lit(0.0)) + float(np.log10(ends + 1)) - tokens * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("_price", F.lit(0.0))).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document of the folder, by a model of six sevenths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    out = F.coalesce(held_out(7), F.lit(False))
    scored = score_documents(documents.select("doc_id", "text", (~out).alias("learn")))
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
