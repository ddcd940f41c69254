"""Runs that share a session, profile counts other than the default, and other input than the usual."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowprofiler.operators import labels, profiles, ratings
from flowprofiler.plans import jobs, pipeline


def test_results_of_two_folders_stand_side_by_side(spark, small_dir, odd_dir):
    first = jobs.profile_flows_preset(spark, small_dir)
    expected = sorted(map(tuple, first.collect()))
    second = jobs.profile_flows_preset(spark, odd_dir)
    assert second.count() > 0
    assert sorted(map(tuple, first.collect())) == expected


def test_more_labels_and_profiles_than_by_default(spark, mid_dir):
    flows = spark.read.parquet(f"{mid_dir}/flow_records.parquet")
    run = pipeline.profile_flows(flows, id_col="flow_uid", n_labels=10, k=4)
    frequent = labels.top_attack_labels(labels.label_counts(flows), n=10).where("n_rows >= 4").count()
    assert run.labels.count() == frequent > 6
    assert "profile_3" in pipeline.report_tables(run)["fingerprint_matrix"].columns
    run.release()


def test_ratings_recommend_for_every_rated_profile(spark, mid_dir):
    rated = jobs.load_ratings(spark, mid_dir)
    run = pipeline.profile_flows(spark.read.parquet(f"{mid_dir}/flow_records.parquet"), id_col="flow_uid", ratings=rated)
    keys = {r[0] for r in rated.select("profile_key").distinct().collect()}
    found = {r["profile_key"]: r["n"] for r in run.recommendations.groupBy("profile_key").agg(F.count("*").alias("n")).collect()}
    wanted = {f"{r['label']}_P{r['profile_id']}" for r in run.centroids.collect()}
    assert found == {k: 3 for k in wanted if k.lower() in keys} and found
    run.release()


def test_no_surviving_feature_is_an_error(spark, small_dir):
    flows = spark.read.parquet(f"{small_dir}/flow_records.parquet")
    with pytest.raises(ValueError, match="survived cleaning"):
        pipeline.profile_flows(flows, id_col="flow_uid", features=("bwd_psh_flags",), labels=("Benign",))


def test_centres_are_means_of_their_rows(spark):
    """Six close clusters in one label need many passes from a poor start."""
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(c, 0.6, (400, 2)) for c in ((0, 0), (1, 1), (2, 0), (3, 1), (4, 0), (9, 9))])
    rows = spark.createDataFrame([("a", p.tolist()) for p in points], "label string, scaled array<double>").cache()
    centres = profiles.fit_profiles(rows, k=6).select(6)["a"]
    owner = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert len(set(owner)) == len(centres) == 6
    assert np.allclose([points[owner == j].mean(axis=0) for j in range(6)], centres, atol=1e-4)


def test_nan_ratings_count_as_missing_only(spark):
    table = spark.createDataFrame([(1, "a_P0", "Isolate-Host", float("nan"))], "rating_id long, profile_key string, action string, effectiveness double")
    actions = spark.createDataFrame([("Isolate-Host",)], "action string")
    found = dict(map(tuple, ratings.ratings_quality_report(table, actions).collect()))
    assert (found["null_effectiveness"], found["out_of_range"]) == (1, 0)


def test_no_break_spaces_are_trimmed(spark):
    row = spark.createDataFrame([("\u00a0DoS\u2003 ",)], "label string").select(labels.strip_ws(F.col("label"))).first()
    assert row[0] == "DoS"


def test_ingest_writes_few_files(spark, small_dir):
    table = jobs.ingest_flow_parquet(spark, small_dir)
    assert len(table.inputFiles()) <= 2 * table.count()
