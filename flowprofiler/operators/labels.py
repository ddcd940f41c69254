"""Label statistics, label choice and the label dictionary.

Counting is one hash aggregation with map-side partial counts, so a label
holding most rows never concentrates work in one task.  Windows below run
only over the per-label count table, whose size is the number of distinct
labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowprofiler.operators.joins import join_small
from flowprofiler.sources.storage import stored

LABEL = "label"

LABEL_COUNTS_SQL = """
SELECT label, count(*) AS n_rows
FROM flow_records
GROUP BY label
"""

ELIGIBLE_LABELS_SQL = """
SELECT label, count(*) AS n_rows, count(*) >= 3 AS eligible
FROM flow_records
WHERE label IS NOT NULL
GROUP BY label
"""

TOP_ATTACK_LABELS_SQL = """
WITH counts AS (
  SELECT label, count(*) AS n_rows FROM flow_records
  WHERE label IS NOT NULL GROUP BY label
), pool AS (
  SELECT label, n_rows FROM counts ORDER BY n_rows DESC, label LIMIT 7
), kept AS (
  SELECT label, n_rows, row_number() OVER (ORDER BY n_rows DESC, label) AS rank
  FROM pool WHERE lower(label) <> 'benign'
)
SELECT CAST(rank AS INTEGER) AS rank, label, n_rows FROM kept WHERE rank <= 6
"""

LABEL_FRACTIONS_SQL = """
SELECT DISTINCT label, CAST(0.05 AS DOUBLE) AS fraction FROM flow_records
"""

INDEX_STRINGS_SQL = """
SELECT label AS value, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS INTEGER) AS idx
FROM flow_records WHERE label IS NOT NULL GROUP BY label
"""

DECODE_INDEXES_SQL = """
WITH dict AS (
  SELECT label AS value,
         CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS INTEGER) AS idx
  FROM flow_records WHERE label IS NOT NULL GROUP BY label
)
SELECT f.flow_uid, d.idx AS label_idx, d.value AS label_decoded
FROM flow_records f JOIN dict d ON f.label = d.value
"""

LABEL_SPELLING_AUDIT_SQL = """
WITH counts AS (
  SELECT label AS spelling, lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) AS folded,
         count(*) AS n_rows
  FROM flow_records WHERE label IS NOT NULL GROUP BY label
)
SELECT folded, spelling, n_rows FROM counts
WHERE folded IN (SELECT folded FROM counts GROUP BY folded HAVING count(*) >= 2)
"""

CLASS_LABEL_CONSISTENCY_SQL = """
WITH pairs AS (
  SELECT label, classlabel, count(*) AS n_rows FROM flow_records
  WHERE label IS NOT NULL GROUP BY label, classlabel
), fam AS (
  SELECT label, count(DISTINCT classlabel) AS n_families FROM pairs GROUP BY label
)
SELECT p.label, p.classlabel, p.n_rows, f.n_families
FROM pairs p JOIN fam f USING (label)
"""


def strip_ws(c):
    """Remove leading and trailing white space of any Unicode kind, no-break spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def label_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """(label, n_rows): rows per exact label value, NULL as its own row."""
    return df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))


def label_fractions(df: DataFrame, fraction: float = 0.05, label: str = LABEL) -> DataFrame:
    """(label, fraction): every distinct label, NULL included, with its sampling fraction."""
    return df.select(F.col(label).alias("label")).distinct().withColumn("fraction", F.lit(float(fraction)))


def eligible_labels(counts: DataFrame, min_rows: int = 3) -> DataFrame:
    """(label, n_rows, eligible): non-NULL labels, eligible with at least ``min_rows`` rows."""
    return counts.where(F.col("label").isNotNull()).withColumn("eligible", F.col("n_rows") >= F.lit(min_rows))


def top_attack_labels(counts: DataFrame, n: int = 6) -> DataFrame:
    """(rank, label, n_rows) of the labels to profile.

    Take the ``n + 1`` most frequent non-NULL labels (ties by label), drop
    those whose lower-case form is exactly 'benign' (no trimming), keep the
    first ``n``.  The top-k runs as a bounded TakeOrderedAndProject; the
    ranking window sees no more rows than that.
    """
    top = (
        counts.where(F.col("label").isNotNull())
        .orderBy(F.desc("n_rows"), F.asc("label"))
        .limit(n + 1)
        .where(F.lower(F.col("label")) != F.lit("benign"))
    )
    w = Window.orderBy(F.desc("n_rows"), F.asc("label"))
    return (
        top.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("rank", "label", "n_rows")
    )


def index_strings(df: DataFrame, col: str = LABEL) -> DataFrame:
    """(value, n_rows, idx): distinct non-NULL values numbered by falling count.

    Ties are broken by value in code-point order, as Spark's StringIndexer
    does.  Values are sorted in ranges, one per task.  A value's index is its
    place in its range plus the sizes of the ranges before it, so any number of
    distinct values can be indexed.
    """
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    order = F.desc("n_rows"), F.asc("value")
    # An increasing id holds the partition in its upper 31 bits and the place in it in the lower 33.
    placed = stored(counts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.select("value", "n_rows", F.shiftright("_id", 33).alias("_range"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_place"))
    offsets, before = [], 0
    for r in sorted(placed.groupBy("_range").count().collect()):
        offsets.append((r["_range"], before))
        before += r["count"]
    starts = df.sparkSession.createDataFrame(offsets, "_range bigint, _before bigint")
    numbered = join_small(placed, starts, "_range", known_rows=len(offsets))
    return numbered.select("value", "n_rows", (F.col("_before") + F.col("_place")).cast("int").alias("idx"))


def encode_indexes(df: DataFrame, dictionary: DataFrame, col: str = LABEL, out: str = "label_idx") -> DataFrame:
    """Add ``out``, the dictionary index of ``col``; rows without an index drop out."""
    d = dictionary.select(F.col("value").alias(col), F.col("idx").alias(out))
    return join_small(df, d, on=col, how="inner")


def decode_indexes(df: DataFrame, dictionary: DataFrame, idx_col: str = "label_idx", out: str = "label_decoded") -> DataFrame:
    """Add ``out``, the dictionary value whose index is ``idx_col``."""
    d = dictionary.select(F.col("idx").alias(idx_col), F.col("value").alias(out))
    return join_small(df, d, on=idx_col, how="left")


def label_spelling_audit(counts: DataFrame) -> DataFrame:
    """(folded, spelling, n_rows) for labels spelled several ways.

    A label folds by trimming white space and lower-casing; a folded value
    with at least two exact spellings lists every spelling.
    """
    c = counts.where(F.col("label").isNotNull()).select(
        F.lower(strip_ws(F.col("label"))).alias("folded"), F.col("label").alias("spelling"), "n_rows"
    )
    w = Window.partitionBy("folded")
    return c.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= 2).drop("_n")


def class_label_consistency(df: DataFrame, label: str = LABEL, family: str = "classlabel") -> DataFrame:
    """(label, classlabel, n_rows, n_families) for each non-NULL label's families.

    ``n_families`` counts the distinct non-NULL families of the label; more
    than one means the label is split across families.
    """
    pairs = (
        df.where(F.col(label).isNotNull())
        .groupBy(F.col(label).alias("label"), F.col(family).alias("classlabel"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    w = Window.partitionBy("label")
    return pairs.withColumn("n_families", F.size(F.collect_set("classlabel").over(w)).cast("bigint"))
