"""Rule priors, the factor model and ratings cleaning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowprofiler.operators import ratings, recommend
from flowprofiler.plans import jobs

RULE_CASES = {
    "DDoS": {"Rate-Limit-IPs": 0.9, "Blacklist-IP": 0.9, "Isolate-Host": 0.3, "Analyze-Payload": 0.7},
    "DoS-Hulk": {"Rate-Limit-IPs": 0.9, "Blacklist-IP": 0.9, "Isolate-Host": 0.3, "Analyze-Payload": 0.7},
    "Botnet": {a: 0.825 for a in recommend.ACTIONS},
    "ATTACK": {"Rate-Limit-IPs": 0.3, "Blacklist-IP": 0.825, "Isolate-Host": 0.825, "Analyze-Payload": 0.7},
    "Infiltration": {"Rate-Limit-IPs": 0.3, "Blacklist-IP": 0.3, "Isolate-Host": 0.3, "Analyze-Payload": 0.7},
    "ddos": {"Rate-Limit-IPs": 0.3, "Blacklist-IP": 0.3, "Isolate-Host": 0.3, "Analyze-Payload": 0.7},
}


def test_rule_cases(spark):
    labels = list(RULE_CASES) + ["BENIGN", "Benign-DNS"]
    profiles = spark.createDataFrame([(lb, 0) for lb in labels], "label string, profile_id int")
    attack = recommend.attack_profiles(profiles)
    assert {r["label"] for r in attack.collect()} == set(RULE_CASES)
    scored = recommend.score_by_rules(recommend.candidate_actions(attack, list(recommend.ACTIONS)))
    got = {(r["label"], r["action"]): r["rating"] for r in scored.collect()}
    for label, expected in RULE_CASES.items():
        for action in recommend.ACTIONS:
            assert got[(label, action)] == pytest.approx(expected.get(action, 0.3))
    assert scored.where("rating < band_low OR rating > band_high").count() == 0


def test_recommendations_are_three_distinct_non_increasing(spark, small_dir):
    recs = jobs.recommend_actions(spark, small_dir).collect()
    by = {}
    for r in recs:
        by.setdefault(r["profile_key"], []).append((r["rank"], r["action"], r["score"]))
    assert by
    for items in by.values():
        items.sort()
        assert [i[0] for i in items] == [1, 2, 3]
        assert len({i[1] for i in items}) == 3
        scores = [i[2] for i in items]
        assert all(s >= 0 for s in scores) and scores == sorted(scores, reverse=True)
    assert not any("benign" in k.lower() for k in by)


def test_recommender_empty_without_ratings(spark):
    empty = spark.createDataFrame([], "profile_key string, action string, rating double")
    assert recommend.fit_recommender(empty) is None


def test_recommend_from_ratings_covers_every_profile(spark, small_dir):
    recs = jobs.recommend_from_ratings(spark, small_dir)
    clean = ratings.drop_benign(jobs.load_ratings(spark, small_dir))
    assert {r["profile_key"] for r in recs.select("profile_key").distinct().collect()} == {
        r["profile_key"] for r in clean.select("profile_key").distinct().collect()
    }
    assert recs.groupBy("profile_key").agg(F.countDistinct("action").alias("n")).where("n <> 3").count() == 0


def test_clean_ratings_laws(spark, odd_dir):
    clean = jobs.load_ratings(spark, odd_dir)
    assert clean.count() == clean.select("rating_id").distinct().count()
    assert clean.where("effectiveness < 0 OR effectiveness > 1").count() == 0
    assert {r["action"] for r in clean.select("action").distinct().collect()} <= set(recommend.ACTIONS)


def test_agreement_bounds(spark, small_dir):
    r = jobs.recommendation_agreement(spark, small_dir).first()
    assert 0 <= r["n_agree"] <= r["n_profiles"]


def test_catalogue_of_any_size_is_paired(spark):
    profiles = spark.createDataFrame([("A_P0",), ("B_P1",)], "profile_key string")
    actions = spark.range(20_000).selectExpr("concat('action-', id) AS action")
    assert recommend.candidate_actions(profiles, actions).distinct().count() == 40_000


def test_planted_feature_ranks_first(spark, small_dir):
    from flowprofiler.operators import features, prepare

    flows = jobs.flows(spark, small_dir).withColumn(
        "label", F.when(F.col("destination_port") >= 50, "high").otherwise("low")
    )
    feats = prepare.numeric_features(flows, exclude=("flow_uid",))
    ranked = features.top_features(features.feature_importance(flows, feats, key="flow_uid", fraction=1.0)).collect()
    assert ranked[0]["feature"] == "destination_port"
    assert ranked[0]["importance"] > 0.9
    total = sum(r["importance"] for r in features.feature_importance(flows, feats, key="flow_uid").collect())
    assert total == pytest.approx(1.0)


def test_single_label_sample_scores_zero(spark):
    from flowprofiler.operators import features, prepare

    df = spark.createDataFrame([(i, "only", float(i), float(i % 3)) for i in range(40)], "id long, label string, a double, b double")
    got = features.feature_importance(df, prepare.numeric_features(df, exclude=("id",)), key="id", fraction=1.0)
    assert all(r["importance"] == 0.0 for r in got.collect())
