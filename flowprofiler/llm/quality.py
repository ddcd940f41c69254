"""Quality rules: robust multivariate outliers among text statistics.

Each document is described by counts taken from its whole text.  The counts are
transformed to a vector of five nearly symmetric statistics.  For every language
and source, a minimum-covariance-determinant estimate finds the centre and
spread of the tightest three quarters of the documents, so junk cannot widen
them; a document far from the centre, by Mahalanobis distance, is rejected.

A source of few documents says little about its own spread.  So the estimate of
every source is drawn towards that of its language, and a language's towards that
of all documents, the less the more documents it rests on.

Everything is DataFrame and SQL work.  Text is read once; the estimates run on a
narrow table, and their groups are summed before any shuffle, so a source that
holds a third of all documents is no burden.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprofiler.operators.joins import join_small

SPACES = " \t\n\x0b\f\r"
STATISTICS = ("word_length", "symbols", "repeated_lines", "repeated_words", "length")

#: Least standard deviation of each statistic, so that a source without a single
#: symbol or repeated line does not reject the first document that has one.
LEAST_SPREAD = (0.15, 0.04, 0.35, 0.25, 0.8)


def text_counts(documents: DataFrame) -> DataFrame:
    """Add whole-text counts to ``documents`` (which must have ``text``) and drop the text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_lines``, lines with a word; ``n_dup_lines``, those equal
    to an earlier one; ``n_repeat_words``, words inside three-word windows that
    occur at least twice in the text.  A null text has no words.
    """
    kept = [c for c in documents.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    step = documents.select(
        *kept,
        F.split(F.btrim(text, F.lit(SPACES)), r"[ \t-\r]+").alias("_words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("_lines"),
    )
    step = step.select(
        *kept, "n_symbols",
        F.when(F.col("_words")[0] == "", 0).otherwise(F.size("_words")).cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "CASE WHEN size(_words) < 4 THEN array() ELSE transform(sequence(0, size(_words) - 3),"
            " i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) END"
        ).alias("_windows"),
    )
    # Only texts with a repeated window pay for sorting windows with their positions.
    step = step.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("_windows")
    step = step.withColumn(
        "_repeated",
        F.expr(
            "sort_array(transform(filter(_sorted, (x, j) -> (j > 0 AND _sorted[greatest(j - 1, 0)].h = x.h)"
            " OR (j < size(_sorted) - 1 AND _sorted[least(j + 1, size(_sorted) - 1)].h = x.h)), x -> x.i))"
        ),
    ).drop("_sorted")
    covered = F.expr(
        "aggregate(transform(_repeated, (p, j) -> IF(j = 0, 3, least(3, p - _repeated[greatest(j - 1, 0)]))), 0L, (a, b) -> a + b)"
    )
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_repeated")


def base_failed() -> Column:
    """Plain rules first: under 50 words, or over half the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _statistics() -> list[Column]:
    """The counts as shares on a square-root scale, and lengths on a log scale."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log((F.col("word_chars") + 1) / words),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        F.sqrt(F.col("n_repeat_words") / words),
        F.log(words),
    ]


def _sum(terms) -> Column:
    return reduce(lambda a, b: a + b, terms)


def _estimate(rows: DataFrame, consistency: float) -> DataFrame:
    """Per group and start: the number, centre and covariance of its rows."""
    p = range(len(STATISTICS))
    return rows.groupBy("group", "start").agg(
        F.count("*").alias("n"),
        *[F.avg(f"x{i}").alias(f"m{i}") for i in p],
        *[(F.coalesce(F.covar_pop(f"x{i}", f"x{j}"), F.lit(0.0)) * consistency).alias(f"c{i}_{j}") for i in p for j in p if j <= i],
    )


def _whitened(est: DataFrame) -> DataFrame:
    """Add the whitening matrix and the log determinant of each covariance.

    ``w_i_j`` is the inverse of the covariance's Cholesky factor, worked out on
    the small table of groups, so that a row's distance needs no nested algebra.
    """
    p, columns = range(len(STATISTICS)), est.columns
    for i in p:
        for j in range(i + 1):
            rest = F.col(f"c{i}_{j}") - _sum([F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)] or [F.lit(0.0)])
            if i == j:
                # What a statistic varies by beyond the earlier ones is never under its least spread.
                est = est.withColumn(f"l{i}_{i}", F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD[i] ** 2))
            else:
                est = est.withColumn(f"l{i}_{j}", rest / F.col(f"l{j}_{j}"))
    for i in p:
        est = est.withColumn(f"w{i}_{i}", 1 / F.col(f"l{i}_{i}"))
        for j in range(i):
            inner = _sum([F.col(f"l{i}_{k}") * F.col(f"w{k}_{j}") for k in range(j, i)])
            est = est.withColumn(f"w{i}_{j}", -inner / F.col(f"l{i}_{i}"))
    return est.select(*columns, *[f"w{i}_{j}" for i in p for j in p if j <= i], (2 * _sum([F.log(f"l{i}_{i}") for i in p])).alias("log_det"))


def _drawn_towards(own: DataFrame, wider: DataFrame, prior_rows: float) -> DataFrame:
    """``own`` estimates mixed with that of their ``above`` group, which counts as ``prior_rows`` documents.

    The result is the centre and covariance of both sets of documents together.
    """
    p = range(len(STATISTICS))
    above = wider.select(F.col("group").alias("above"), F.struct("*").alias("u"))
    share = F.col("n") / (F.col("n") + prior_rows)
    off = [F.col(f"m{i}") - F.col(f"u.m{i}") for i in p]
    return own.join(above, "above").select(
        "group", "above", "n",
        *[(F.col(f"u.m{i}") + share * off[i]).alias(f"m{i}") for i in p],
        *[(share * F.col(f"c{i}_{j}") + (1 - share) * (F.col(f"u.c{i}_{j}") + share * off[i] * off[j])).alias(f"c{i}_{j}") for i in p for j in p if j <= i],
    )


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from the estimate joined to it."""
    p = range(len(STATISTICS))
    return _sum([F.pow(_sum([F.col(f"w{i}_{j}") * (F.col(f"x{j}") - F.col(f"m{j}")) for j in range(i + 1)]), 2) for i in p])


def robust_estimates(rows: DataFrame, share: float = 0.75, steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant estimate of ``x0..x4`` for every ``group``.

    Two starts, the rows nearest to the medians by summed and by largest
    deviation, are each improved by ``steps`` concentration steps: estimate the
    chosen rows, then choose the ``share`` of the group nearest to that
    estimate.  No step can raise the determinant; the smaller one wins.
    """
    p = range(len(STATISTICS))
    centre = rows.groupBy("group").agg(*[F.percentile_approx(f"x{i}", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q{i}") for i in p]).checkpoint()
    off = [F.abs(F.col(f"x{i}") - F.col(f"q{i}")[1]) / F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(LEAST_SPREAD[i])) for i in p]
    groups = centre.count()  # every estimate has a row or two for each; rows of a large group stay where they are
    far = join_small(rows, centre, "group", known_rows=groups).select(
        "group", *[f"x{i}" for i in p],
        F.posexplode(F.array(_sum([o * o for o in off]), F.greatest(*off))).alias("start", "d"),
    )
    consistency = 1.4  # the nearest 75% of a normal cloud of five dimensions understate its covariance by so much
    est = None
    for _ in range(steps):
        cut = far.groupBy("group", "start").agg(F.percentile_approx("d", share, 1000).alias("cut")).checkpoint()
        near = join_small(far, cut, ["group", "start"], known_rows=2 * groups).where(F.col("d") <= F.col("cut"))
        est = _whitened(_estimate(near, consistency)).checkpoint()
        far = join_small(rows, est, "group", known_rows=2 * groups).select("group", "start", *[f"x{i}" for i in p], _distance().alias("d"))
    best = est.groupBy("group").agg(F.min_by(F.struct(*est.columns[1:]), "log_det").alias("e"))
    return best.select("group", "e.*").drop("start").checkpoint()


def judge_quality(documents: DataFrame, cutoff: float = 30.0, prior_rows: float = 100.0) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, counts, distance and verdict of every document.

    Other columns than these and ``text`` are left out.  Documents that
    fail the base rules neither count in the estimates nor are kept.  In the estimate
    of a source, its language as a whole counts as ``prior_rows`` more documents,
    and so do all documents in that of a language; no number of documents
    switches the rule.  Null languages and sources are groups like any other.
    ``cutoff`` is a squared distance; clean texts of unusual length lie well below
    it.  An empty table gives an empty result.
    """
    groups = [F.lit(0).cast("long"), F.xxhash64(F.lit(1), F.to_json(F.struct("lang"))), F.xxhash64(F.lit(2), F.to_json(F.struct("lang", "source")))]
    counted = text_counts(documents.select("doc_id", "lang", "source", "text")).withColumn("base_failed", base_failed()).checkpoint()
    marked = counted.select("*", F.array(*groups).alias("_groups"), *[s.alias(f"x{i}") for i, s in enumerate(_statistics())])
    passing = marked.where("NOT base_failed").select("_groups", *[f"x{i}" for i in range(len(STATISTICS))])
    kinds = passing.groupBy("_groups").agg(F.count("*")).select(F.posexplode("_groups").alias("level", "group"), "_groups")
    kinds = kinds.select("level", "group", F.get("_groups", F.col("level") - 1).alias("above")).distinct()
    rows = passing.select(F.explode("_groups").alias("group"), *[f"x{i}" for i in range(len(STATISTICS))]).checkpoint()
    found = robust_estimates(rows).join(kinds, "group").checkpoint()
    everything, languages, sources = (found.where(F.col("level") == level) for level in range(3))
    languages = _drawn_towards(languages, everything, prior_rows)
    final = _whitened(_drawn_towards(sources, languages, prior_rows)).drop("above", "n", "log_det").checkpoint()
    judged = join_small(marked.withColumn("group", F.col("_groups")[2]), final, "group", "left")
    return judged.select(
        *counted.columns,
        _distance().alias("distance"),
        (~F.col("base_failed") & (F.coalesce(_distance(), F.lit(0.0)) <= cutoff)).alias("kept"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of the folder's ``documents`` table."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "source", "text")
    return judge_quality(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def drop_low_quality(documents: DataFrame) -> DataFrame:
    """``documents`` without those that the quality rules reject, columns unchanged.

    Rows are matched by all that a verdict depends on, so neither a null nor a
    shared ``doc_id`` matters.
    """
    judged_by = [documents[c] for c in ("lang", "source", "text")]
    row = F.xxhash64(documents["doc_id"], *judged_by, *map(F.isnull, judged_by))
    judged = judge_quality(documents.select(row.alias("doc_id"), *judged_by))
    rejected = judged.where("NOT kept").select(F.col("doc_id").alias("_row")).distinct().checkpoint()
    return join_small(documents, rejected, row == rejected["_row"], "left_anti")
