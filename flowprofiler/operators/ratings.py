"""Analysts' historical effectiveness ratings: cleaning, summaries, audit.

Cleaning de-duplicates by rating id, normalizes keys, matches actions to
the catalogue ignoring case, and drops unusable ratings.  The catalogue is
a small table joined by broadcast after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowprofiler.operators.joins import join_small
from flowprofiler.operators.labels import strip_ws
from flowprofiler.operators.recommend import top_n

_CLEAN_CTE = """
WITH d AS (
  SELECT DISTINCT ON (rating_id) rating_id, profile_key, action, effectiveness FROM mitigation_ratings
), c AS (
  SELECT d.rating_id, lower(regexp_replace(d.profile_key, '^\\s+|\\s+$', '', 'g')) AS profile_key,
         a.action, d.effectiveness
  FROM d JOIN mitigation_actions a
    ON lower(regexp_replace(d.action, '^\\s+|\\s+$', '', 'g')) = lower(a.action)
  WHERE d.effectiveness IS NOT NULL AND NOT isnan(d.effectiveness)
    AND d.effectiveness >= 0 AND d.effectiveness <= 1
)
"""

LOAD_RATINGS_SQL = _CLEAN_CTE + "SELECT rating_id, profile_key, action, effectiveness FROM c"

RATING_MATRIX_SQL = _CLEAN_CTE + """
SELECT profile_key, action, count(*) AS n_ratings, avg(effectiveness) AS mean_effectiveness
FROM c GROUP BY profile_key, action
"""

TOP_RATED_ACTIONS_SQL = _CLEAN_CTE + """
, m AS (
  SELECT profile_key, action, avg(effectiveness) AS mean_effectiveness
  FROM c WHERE NOT contains(profile_key, 'benign') GROUP BY profile_key, action
), r AS (
  SELECT profile_key, action, mean_effectiveness,
         row_number() OVER (PARTITION BY profile_key ORDER BY mean_effectiveness DESC, action) AS rank
  FROM m
)
SELECT profile_key, CAST(rank AS INTEGER) AS rank, action, mean_effectiveness FROM r WHERE rank <= 3
"""

RECOMMENDATION_TABLE_SQL = """
WITH t AS (""" + TOP_RATED_ACTIONS_SQL + """)
SELECT profile_key,
       coalesce(max(action) FILTER (WHERE rank = 1), 'N/A') AS action_1,
       coalesce(max(action) FILTER (WHERE rank = 2), 'N/A') AS action_2,
       coalesce(max(action) FILTER (WHERE rank = 3), 'N/A') AS action_3
FROM t GROUP BY profile_key
"""

RATINGS_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT DISTINCT ON (rating_id) rating_id, profile_key, action, effectiveness FROM mitigation_ratings
), m AS (
  SELECT d.*, a.action AS cat_action FROM d LEFT JOIN mitigation_actions a
    ON lower(regexp_replace(d.action, '^\\s+|\\s+$', '', 'g')) = lower(a.action)
)
SELECT 'repeated' AS reason, (SELECT count(*) FROM mitigation_ratings) - (SELECT count(*) FROM d) AS n
UNION ALL SELECT 'unknown_action', count(*) FILTER (WHERE cat_action IS NULL) FROM m
UNION ALL SELECT 'null_effectiveness', count(*) FILTER (WHERE effectiveness IS NULL OR isnan(effectiveness)) FROM m
UNION ALL SELECT 'out_of_range', count(*) FILTER (WHERE effectiveness < 0 OR effectiveness > 1) FROM m
UNION ALL SELECT 'key_padded', count(*) FILTER (WHERE profile_key <> regexp_replace(profile_key, '^\\s+|\\s+$', '', 'g')) FROM m
UNION ALL SELECT 'action_respelled', count(*) FILTER (WHERE cat_action IS NOT NULL AND action <> cat_action) FROM m
"""


def _catalogue(actions: DataFrame) -> DataFrame:
    return actions.select(F.col("action").alias("_cat"), F.lower(F.col("action")).alias("_cat_key"))


def _distinct_ratings(ratings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per rating_id with ``_copies``, its number of rows.

    Repeated rows are exact copies, so any one stands for all.
    """
    return ratings.groupBy("rating_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.any_value("profile_key").alias("profile_key"),
        F.any_value("action").alias("action"),
        F.any_value("effectiveness").alias("effectiveness"),
        *[F.any_value(c).alias(c) for c in keep],
    )


def _matched(ratings: DataFrame, actions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    d = _distinct_ratings(ratings, keep).withColumn("_cat_key", F.lower(strip_ws(F.col("action"))))
    return join_small(d, _catalogue(actions), on="_cat_key", how="left")


def clean_ratings(ratings: DataFrame, actions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(rating_id, profile_key, action, effectiveness) of usable ratings.

    One row per rating_id; profile_key trimmed and lower-cased; action
    spelled as in the catalogue; ratings with an unknown action or an
    effectiveness that is NULL, NaN or outside [0, 1] are dropped.  ``keep``
    names further columns to carry along.
    """
    m = _matched(ratings, actions, keep)
    eff = F.col("effectiveness")
    return m.where(
        F.col("_cat").isNotNull() & eff.isNotNull() & ~F.isnan(eff) & (eff >= 0) & (eff <= 1)
    ).select(
        "rating_id",
        F.lower(strip_ws(F.col("profile_key"))).alias("profile_key"),
        F.col("_cat").alias("action"),
        F.col("effectiveness").cast("double").alias("effectiveness"),
        *keep,
    )


def load_ratings(df: DataFrame, profile_col: str, action_col: str, rating_col: str) -> DataFrame:
    """(profile_key, action, rating) recommender input from any ratings table."""
    return df.select(
        F.col(profile_col).cast("string").alias("profile_key"),
        F.col(action_col).cast("string").alias("action"),
        F.col(rating_col).cast("double").alias("rating"),
    )


def rating_matrix(clean: DataFrame) -> DataFrame:
    """(profile_key, action, n_ratings, mean_effectiveness) per rated pair."""
    return clean.groupBy("profile_key", "action").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("effectiveness").alias("mean_effectiveness")
    )


def drop_benign(df: DataFrame, key: str = "profile_key") -> DataFrame:
    """Rows whose key does not contain 'benign' in any case."""
    return df.where(~F.lower(F.col(key)).contains("benign"))


def top_rated_actions(clean: DataFrame, n: int = 3) -> DataFrame:
    """(profile_key, rank, action, mean_effectiveness): each attack profile's best-rated actions."""
    matrix = rating_matrix(drop_benign(clean))
    return top_n(matrix, "mean_effectiveness", n).select("profile_key", "rank", "action", "mean_effectiveness")


REASONS = ("repeated", "unknown_action", "null_effectiveness", "out_of_range", "key_padded", "action_respelled")


def ratings_quality_report(ratings: DataFrame, actions: DataFrame) -> DataFrame:
    """(reason, n): ratings rejected or repaired by cleaning, per reason.

    'repeated' counts rows beyond the first per rating_id; the other
    reasons count distinct rating_ids, and one rating can count under
    several.
    """
    m = _matched(ratings, actions)
    eff = F.col("effectiveness")
    counts = m.agg(
        F.sum(F.col("_copies") - 1).alias("repeated"),
        F.count_if(F.col("_cat").isNull()).alias("unknown_action"),
        F.count_if(eff.isNull() | F.isnan(eff)).alias("null_effectiveness"),
        F.count_if(~F.isnan(eff) & ((eff < 0) | (eff > 1))).alias("out_of_range"),
        F.count_if(F.col("profile_key") != strip_ws(F.col("profile_key"))).alias("key_padded"),
        F.count_if(F.col("_cat").isNotNull() & (F.col("action") != F.col("_cat"))).alias("action_respelled"),
    )
    rows = F.array(*[F.struct(F.lit(r).alias("reason"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("n")) for r in REASONS])
    return counts.select(F.inline(rows))
