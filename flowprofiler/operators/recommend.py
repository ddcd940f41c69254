"""Mitigation recommendations for attack profiles.

Candidate pairs are all attack profiles with all catalogue actions, rule priors are one CASE
expression, and the factor model is MLlib's ALS.  Ranking uses a window
partitioned by profile over the scored pairs, a handful of rows per
profile.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowprofiler.operators.joins import join_small
from flowprofiler.operators.labels import index_strings, strip_ws
from flowprofiler.sources.storage import stored

# The seven mitigation actions of the catalogue.
ACTIONS = (
    "Rate-Limit-IPs",
    "Block-Port-80",
    "Isolate-Host",
    "Analyze-Payload",
    "Reset-Connection",
    "Blacklist-IP",
    "Apply-WAF-Rule",
)


@dataclass(frozen=True)
class Rule:
    """A mitigation rule: matching labels and actions get the band's midpoint.

    ``label_contains`` is a case-sensitive substring (None matches any
    label); ``actions`` None matches any action.
    """

    priority: int
    label_contains: tuple[str, ...] | None
    actions: tuple[str, ...] | None
    low: float
    high: float

    @property
    def midpoint(self) -> float:
        return (self.low + self.high) / 2.0


# The default rules, first match wins.  'DoS' also covers 'DDoS'.  A
# 'Botnet' label rates every action highly.
DEFAULT_RULES = (
    Rule(1, ("DoS",), ("Rate-Limit-IPs", "Blacklist-IP"), 0.80, 1.00),
    Rule(2, ("Botnet",), None, 0.70, 0.95),
    Rule(3, ("ATTACK",), ("Isolate-Host", "Blacklist-IP"), 0.70, 0.95),
    Rule(4, None, ("Analyze-Payload",), 0.60, 0.80),
    Rule(5, None, None, 0.10, 0.50),
)

ATTACK_PROFILES_SQL = """
WITH s AS (
  SELECT model_version, trim(label) AS label, profile_id, published_at FROM signature_centroids
), v AS (
  SELECT label, model_version,
         row_number() OVER (PARTITION BY label ORDER BY max(published_at) DESC, model_version DESC) AS rn
  FROM s GROUP BY label, model_version
)
SELECT DISTINCT s.label || '_P' || CAST(s.profile_id AS VARCHAR) AS profile_key, s.label, s.profile_id
FROM s JOIN v ON s.label = v.label AND s.model_version = v.model_version AND v.rn = 1
WHERE NOT contains(lower(s.label), 'benign')
"""

CANDIDATE_ACTIONS_SQL = (
    "SELECT p.profile_key, a.action FROM (" + ATTACK_PROFILES_SQL + ") p, mitigation_actions a"
)

SCORE_BY_RULES_SQL = """
WITH p AS (""" + ATTACK_PROFILES_SQL + """),
c AS (SELECT p.profile_key, p.label, a.action FROM p, mitigation_actions a),
r AS (
  SELECT profile_key, action,
    CASE
      WHEN contains(label, 'DoS') AND action IN ('Rate-Limit-IPs', 'Blacklist-IP') THEN 1
      WHEN contains(label, 'Botnet') THEN 2
      WHEN contains(label, 'ATTACK') AND action IN ('Isolate-Host', 'Blacklist-IP') THEN 3
      WHEN action = 'Analyze-Payload' THEN 4
      ELSE 5 END AS rule
  FROM c
)
SELECT profile_key, action, rule,
  CASE rule WHEN 1 THEN 0.80 WHEN 2 THEN 0.70 WHEN 3 THEN 0.70 WHEN 4 THEN 0.60 ELSE 0.10 END::DOUBLE AS band_low,
  CASE rule WHEN 1 THEN 1.00 WHEN 2 THEN 0.95 WHEN 3 THEN 0.95 WHEN 4 THEN 0.80 ELSE 0.50 END::DOUBLE AS band_high,
  CASE rule WHEN 1 THEN 0.90 WHEN 2 THEN 0.825 WHEN 3 THEN 0.825 WHEN 4 THEN 0.70 ELSE 0.30 END::DOUBLE AS rating
FROM r
"""


def profile_key(label: Column, profile_id: Column) -> Column:
    """'<label>_P<profile_id>', e.g. 'DoS-Hulk_P2'."""
    return F.concat(label, F.lit("_P"), profile_id.cast("string"))


def folded_key(key: Column) -> Column:
    """The key in lower case and without surrounding white space, the form in which keys are compared."""
    return F.lower(strip_ws(key))


def attack_profiles(profiles: DataFrame) -> DataFrame:
    """(profile_key, label, profile_id) of profiles whose label does not contain 'benign' in any case."""
    return (
        profiles.where(~F.lower(F.col("label")).contains("benign"))
        .select(profile_key(F.col("label"), F.col("profile_id")).alias("profile_key"), "label", "profile_id")
        .distinct()
    )


def candidate_actions(profiles: DataFrame, actions: DataFrame | list[str]) -> DataFrame:
    """Every attack profile paired with every action.

    ``actions`` is a catalogue table with an ``action`` column, or a list of
    names, which expands where the profiles already are.  All pairs are the
    result wanted, so a catalogue of any size is paired inside Spark.
    """
    if isinstance(actions, DataFrame):
        return profiles.crossJoin(actions.select("action").distinct())
    return profiles.select("*", F.explode(F.array(*[F.lit(a) for a in actions])).alias("action"))


def _rule_matches(rule: Rule, label: Column, action: Column) -> Column:
    cond = F.lit(True)
    if rule.label_contains is not None:
        any_part = label.contains(rule.label_contains[0])
        for part in rule.label_contains[1:]:
            any_part = any_part | label.contains(part)
        cond = cond & any_part
    if rule.actions is not None:
        cond = cond & action.isin(list(rule.actions))
    return cond


def score_by_rules(candidates: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Add rule, band_low, band_high and rating (the band midpoint) to each pair.

    The first matching rule wins; labels match by case-sensitive substring.
    """
    label, action = F.col("label"), F.col("action")
    ordered = sorted(rules, key=lambda r: r.priority)

    def cascade(value) -> Column:
        expr = None
        for r in ordered:
            cond = _rule_matches(r, label, action)
            expr = F.when(cond, F.lit(value(r))) if expr is None else expr.when(cond, F.lit(value(r)))
        return expr

    return candidates.select(
        "*",
        cascade(lambda r: r.priority).cast("int").alias("rule"),
        cascade(lambda r: float(r.low)).cast("double").alias("band_low"),
        cascade(lambda r: float(r.high)).cast("double").alias("band_high"),
        cascade(lambda r: r.midpoint).cast("double").alias("rating"),
    )


@dataclass
class Recommender:
    """The factors of a fitted model: (profile_key, profile_factors) and (action, action_factors)."""

    profiles: DataFrame
    actions: DataFrame
    rank: int

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to (profile_key, action) pairs; unknown profiles or actions drop out."""
        joined = join_small(join_small(pairs, self.profiles, "profile_key"), self.actions, "action")
        product = F.expr(" + ".join(f"profile_factors[{i}] * action_factors[{i}]" for i in range(self.rank)))
        return joined.withColumn("prediction", product).drop("profile_factors", "action_factors")


@contextmanager
def _factors_released(spark: SparkSession):
    """Release the factor tables that MLlib leaves in executors' memory after a fit."""
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = set(cached())
    yield
    for number, table in dict(cached()).items():
        if number not in before and (table.name() or "").startswith(("userFactors", "itemFactors")):
            table.unpersist()


def fit_recommender(
    ratings: DataFrame,
    rank: int = 5,
    reg_param: float = 0.1,
    max_iter: int = 10,
    seed: int = 42,
    rating_col: str = "rating",
    blocks: int = 4,
) -> Recommender | None:
    """Explicit-feedback, non-negative ALS over (profile_key, action, rating).

    Profiles and actions are numbered by falling frequency (ties by name).
    Returns None when there are no ratings.  The dictionaries of profiles and
    actions are broadcast only while they are small.  ``blocks`` is the number
    of parts in which profiles and actions are factored side by side.  The factors
    are stored in the shared folder; nothing stays cached.
    """
    profiles = index_strings(ratings, "profile_key").select(F.col("value").alias("profile_key"), F.col("idx").alias("profile_idx"))
    actions = index_strings(ratings, "action").select(F.col("value").alias("action"), F.col("idx").alias("action_idx"))
    if profiles.isEmpty():
        return None
    indexed = join_small(join_small(ratings, profiles, "profile_key"), actions, "action")
    als = ALS(
        userCol="profile_idx",
        itemCol="action_idx",
        ratingCol=rating_col,
        rank=rank,
        regParam=reg_param,
        maxIter=max_iter,
        nonnegative=True,
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    )
    with _factors_released(ratings.sparkSession):
        model = als.fit(indexed.select("profile_idx", "action_idx", F.col(rating_col).cast("float").alias(rating_col)))
        by_profile = model.userFactors.select(F.col("id").alias("profile_idx"), F.col("features").alias("profile_factors"))
        by_action = model.itemFactors.select(F.col("id").alias("action_idx"), F.col("features").alias("action_factors"))
        return Recommender(
            stored(profiles.join(by_profile, "profile_idx").drop("profile_idx")),
            stored(actions.join(by_action, "action_idx").drop("action_idx")),
            rank,
        )


def top_n(scored: DataFrame, score_col: str, n: int = 3, key: str = "profile_key") -> DataFrame:
    """Keep each profile's ``n`` best actions: rank by falling score, ties by action."""
    w = Window.partitionBy(key).orderBy(F.desc(score_col), F.asc("action"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def recommend_actions(recommender: Recommender, pairs: DataFrame, n: int = 3) -> DataFrame:
    """(profile_key, rank, action, score): each profile's ``n`` best predicted actions.

    Every pair is scored, already-rated ones included; scores are the model's
    non-negative predictions.
    """
    scored = recommender.score(pairs.select("profile_key", "action")).withColumn(
        "score", F.col("prediction").cast("double")
    )
    return top_n(scored, "score", n).select("profile_key", "rank", "action", "score")


def recommendation_agreement(recommendations: DataFrame, rule_scores: DataFrame) -> DataFrame:
    """(n_profiles, n_agree, agree_pct): how often rank 1 is among the best-rated rule actions."""
    w = Window.partitionBy("profile_key")
    best = (
        rule_scores.withColumn("_max", F.max("rating").over(w))
        .where(F.col("rating") == F.col("_max"))
        .select("profile_key", "action")
        .withColumn("_best", F.lit(True))
    )
    first = recommendations.where(F.col("rank") == 1).select("profile_key", "action")
    profiles = rule_scores.select("profile_key").distinct()
    joined = profiles.join(first, "profile_key", "left").join(best, ["profile_key", "action"], "left")
    return joined.agg(
        F.count(F.lit(1)).alias("n_profiles"),
        F.count_if(F.col("_best").isNotNull()).alias("n_agree"),
    ).withColumn(
        "agree_pct", F.when(F.col("n_profiles") > 0, F.lit(100.0) * F.col("n_agree") / F.col("n_profiles"))
    )


def backtest(train: DataFrame, held_out: DataFrame, actions: DataFrame) -> DataFrame:
    """(action, n_train, n_held_out, n_scored, rmse_model, rmse_mean) for every catalogue action.

    The factor model and each action's mean are fitted to ``train`` and
    predict the ratings of ``held_out`` (both: profile_key, action, rating).
    A held-out rating is scored if ``train`` has its profile and its action;
    the errors are NULL for an action without one.
    """
    means = train.groupBy("action").agg(F.count("*").alias("n_train"), F.avg("rating").alias("mean"))
    held = held_out.groupBy("action").agg(F.count("*").alias("n_held_out"))
    model = fit_recommender(train)
    scored = held_out.withColumn("prediction", F.lit(None).cast("float")).limit(0) if model is None else model.score(held_out)
    errors = scored.join(means.select("action", "mean"), "action").groupBy("action").agg(
        F.count("*").alias("n_scored"),
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("rmse_model"),
        F.sqrt(F.avg((F.col("mean") - F.col("rating")) ** 2)).alias("rmse_mean"),
    )
    table = actions.select("action").distinct()
    for part in (means.drop("mean"), held, errors):
        table = table.join(part, "action", "left")
    return table.fillna(0, ["n_train", "n_held_out", "n_scored"])


def host_worklist(assigned: DataFrame, best: DataFrame) -> DataFrame:
    """Per attacked host and profile: its flows, their sources and time span, and the best actions.

    ``assigned`` has flow_uid, dst_ip, src_ip, timestamp, label and profile_id,
    ``best`` has profile_key, rank and action.  Copies of a flow count once.
    Keys match ignoring case and surrounding white space; a profile without a
    rated key has no actions.  Flows are summed per source first, so that a host
    under attack from many sources is spread over all tasks.
    """
    place = ["dst_ip", "label", "profile_id"]
    pairs = assigned.dropDuplicates(["flow_uid"]).groupBy(*place, "src_ip").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    hosts = pairs.groupBy(*place).agg(
        F.sum("n").alias("n_flows"), F.count("*").alias("n_sources"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )
    actions = best.groupBy(folded_key(F.col("profile_key")).alias("_key")).agg(F.array_sort(F.collect_list(F.struct("rank", "action")))["action"].alias("actions"))
    found = join_small(hosts.withColumn("_key", folded_key(profile_key(F.col("label"), F.col("profile_id")))), actions, "_key", "left")
    return found.withColumn("actions", F.coalesce("actions", F.expr("CAST(array() AS array<string>)"))).drop("_key")
