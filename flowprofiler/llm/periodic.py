"""Runs of words that repeat with a period, such as a phrase said over and over.

A run is a stretch of words in which words one period apart are identical and which no
neighbouring word extends; its period is the smallest such distance.  Runs are found
by comparing positions i and i + q on a grid for every period q: a run that is long
for its period covers a grid point, and the lengths of the matches from there to the
right and left give its exact ends.  The grids of all periods together have about
n log n points for n words.

Most of these matches end within a few words.  For the others, a sample of the
positions is sorted by the words from there on.  The sample is a difference cover:
within ``COVER`` words, any two positions reach sampled ones at the same time.  The
least match between neighbours in the sorted order, read from a table of minima over
ranges, is then the length of the match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROOT = 4
COVER = _ROOT**2  # positions are sampled by their remainder modulo this number
# 0 .. r-1 and the multiples of r below r*r: every difference modulo r*r occurs between two of them.
SAMPLED = np.union1d(np.arange(_ROOT), np.arange(0, COVER, _ROOT))
_PARTNER = np.array([next(x for x in SAMPLED if (x + d) % COVER in SAMPLED) for d in range(COVER)])
LEAST_COMPARED = 8  # most matches are shorter than so many words, and then need no sorted positions
POINTS_AT_ONCE = 1 << 20
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Matches:
    """Lengths of the matches between the words from two positions of a text on."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.words = np.concatenate([words, np.full(COVER, -1, words.dtype)])  # no word equals the end of the text
        self.rank: np.ndarray | None = None

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from ``i`` and ``j`` on, for positions i < j <= n."""
        found = np.zeros(len(i), np.int64)
        to_sampled = LEAST_COMPARED + (_PARTNER[(j - i) % COVER] - i - LEAST_COMPARED) % COVER
        left = np.arange(len(i))
        for step in range(LEAST_COMPARED + COVER):
            left = left[self.words[i[left] + step] == self.words[j[left] + step]]
            if not len(left):
                break
            found[left] = step + 1
            ready = to_sampled[left] == step
            at = left[ready]
            if len(at):
                found[at] = step + self._between_sampled(i[at] + step, j[at] + step)
                left = left[~ready]
        return found

    def _between_sampled(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        if self.rank is None:
            self._sort_sampled()
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(self.least[level, low], self.least[level, high - (1 << level)])

    def _sort_sampled(self) -> None:
        """Rank the sampled positions by the words from there on, and measure the match of neighbours."""
        at = np.arange(self.n + 1)
        at = at[np.isin(at % COVER, SAMPLED)]

        def ranks_by(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            order = np.lexsort(keys[::-1])
            new = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
            ranks = np.full(self.n + 1 + COVER, -1, np.int32)
            ranks[at[order]] = np.concatenate([[0], np.cumsum(new)])
            return order, ranks

        order, ranks = ranks_by([self.words[at + step] for step in range(COVER)])
        spans = [(COVER, ranks)]
        while ranks[at].max() + 1 < len(at):  # two are equal so far: they differ by what follows
            width = spans[-1][0]
            order, ranks = ranks_by([ranks[at], ranks[np.minimum(at + width, self.n + 1)]])
            spans.append((2 * width, ranks))
        self.rank = ranks
        i, j = at[order][:-1], at[order][1:]
        for width, ranks in reversed(spans[:-1]):
            same = ranks[i] == ranks[j]
            i, j = i + width * same, j + width * same
        for _ in range(COVER):
            same = self.words[i] == self.words[j]
            i, j = i + same, j + same
        match = (i - at[order][:-1]).astype(np.int32)
        self.least = np.zeros((max(1, len(match).bit_length()), max(1, len(match))), np.int32)
        self.least[0, : len(match)] = match
        for level in range(1, len(self.least)):
            half = 1 << (level - 1)
            self.least[level, :-half] = np.minimum(self.least[level - 1, :-half], self.least[level - 1, half:])


def find_runs(words: np.ndarray, least_length: int = 24, least_repeats: int = 3) -> np.ndarray:
    """Rows (start, length, period) of every run, by start, then period.

    ``words`` holds a number for each word, equal for equal words and never
    negative.  A run counts if it has ``least_length`` words and ``least_repeats``
    periods, at least 2.
    """
    n = len(words)
    periods = np.arange(1, n // least_repeats + 1) if n >= least_length else np.zeros(0, np.int64)
    # A run of period q has at least so many positions i for which i + q is in the run too.
    steps = np.maximum(least_length - periods, (least_repeats - 1) * periods)
    points = (n - periods - 1) // steps + 1
    ends = np.cumsum(points)
    forward = backward = None
    found, first = [np.zeros((0, 3), np.int64)], 0
    while first < len(periods):
        before = ends[first] - points[first]
        last = max(first + 1, int(np.searchsorted(ends, before + POINTS_AT_ONCE, "right")))
        part = slice(first, last)
        i = (np.arange(before, ends[last - 1]) - np.repeat(ends[part] - points[part], points[part])) * np.repeat(steps[part], points[part])
        q = np.repeat(periods[part], points[part])
        same = words[i] == words[i + q]
        i, q, first = i[same], q[same], last
        if not len(i):
            continue
        forward = forward or Matches(words)
        right = forward.lengths(i, i + q)
        backward = backward or Matches(words[::-1])
        left = backward.lengths(n - i - q, n - i)
        length = left + right + q
        long = length >= np.maximum(least_length, least_repeats * q)
        found.append(np.stack([i - left, length, q], axis=1)[long])
    runs = np.concatenate(found)
    # The same stretch is found again for multiples of its period: the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(documents: DataFrame, least_length: int = 24, least_repeats: int = 3) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (start, length and period in words) and ``collapsed`` for every row.

    Words are separated by ASCII white space and compared byte by byte.
    ``collapsed`` holds the words, joined by spaces, without those that repeat: in
    every run, the words after its first period.  Overlapping runs each count.
    A null, empty or blank text has no words, no runs and an empty ``collapsed``.
    Rows are judged one by one, so repeated and null ``doc_id``s are kept as they
    are; an empty table gives an empty table, and other columns are not read.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sizes, runs, kept = [], [], []
                for text in part["text"]:
                    words = (text.as_py() or b"").split()
                    numbers: dict[bytes, int] = {}
                    found = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32), least_length, least_repeats)
                    if len(found):
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, found[:, 0] + found[:, 2], 1)
                        np.add.at(change, found[:, 0] + found[:, 1], -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    sizes.append(len(change) - 1 if len(found) else len(words))
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in found.tolist()])
                    kept.append(b" ".join(words))
                columns = [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(runs, RUN_TYPE), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(kernel, schema)


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """One row of figures and digests for each row of ``collapse_runs``.

    ``start``, ``length``, ``period`` and ``exponent_milli`` describe the run with the
    most periods (the first of equals), and are null without runs.  ``runs_sha256``
    covers a line ``start,length,period`` for every run, ``collapsed_sha256`` the
    text that is left.
    """
    more_periods = lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    strongest = F.aggregate("runs", F.try_element_at("runs", F.lit(1)), more_periods)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = collapsed.withColumn("strongest", strongest)
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
