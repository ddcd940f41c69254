"""End-to-end runs: both paths, both modes, stored results and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowprofiler.operators import labels as lab
from flowprofiler.plans import jobs, pipeline
from flowprofiler.sources.storage import fresh_folder


@pytest.fixture(scope="module")
def full_run(spark, small_dir):
    run = pipeline.profile_flows(jobs.table(spark, small_dir, "flow_records"), mode="full", id_col="flow_uid")
    yield run
    run.release()


def test_full_run_tables_agree(spark, small_dir, full_run):
    counts = {r["label"]: r["n_rows"] for r in full_run.labels.collect()}
    sizes = {}
    for r in full_run.fingerprints.collect():
        sizes[r["label"]] = sizes.get(r["label"], 0) + r["n_rows"]
    assert sizes == counts
    fp = {(r["label"], r["profile_id"]) for r in full_run.fingerprints.collect()}
    st = {(r["label"], r["profile_id"]) for r in full_run.stability.collect()}
    ce = {(r["label"], r["profile_id"]) for r in full_run.centroids.collect()}
    assert fp == st == ce
    recs = full_run.recommendations.collect()
    assert {r["profile_key"] for r in recs} == {f"{lb}_P{p}" for lb, p in ce if "benign" not in lb.lower()}
    assert full_run.projection.count() == sum(counts.values())
    summary = full_run.summary.first()
    assert summary["mode"] == "Full" and summary["n_records"] == full_run.n_records
    assert len(summary["top_features"].split(", ")) == 3


def test_labels_follow_the_top_attack_rule(spark, small_dir, full_run):
    expected = [r["label"] for r in jobs.top_attack_labels(spark, small_dir).collect() if r["n_rows"] >= 3]
    assert sorted(r["label"] for r in full_run.labels.collect()) == sorted(expected)


def test_write_results_twice_replaces(spark, full_run):
    out = fresh_folder(spark, "results-test")
    first = {r["table_name"]: r["n_rows"] for r in pipeline.write_results(full_run, out).collect()}
    second = {r["table_name"]: r["n_rows"] for r in pipeline.write_results(full_run, out).collect()}
    assert first == second
    assert first["summary"] == 1 and first["top_features"] <= 10
    assert first["projection"] == spark.read.parquet(f"{out}/projection").count()


def test_preset_run_weighted_means(spark, small_dir):
    rows = jobs.profile_flows_preset(spark, small_dir).collect()
    legacy = jobs.flows(spark, small_dir, "legacy_flows")
    for label in ("ATTACK", "BENIGN"):
        part = [r for r in rows if r["label"] == label]
        n = sum(r["n_rows"] for r in part)
        assert n == legacy.where(F.col("label") == label).count()
        mean = sum(r["n_rows"] * r["flow_duration"] for r in part) / n
        truth = legacy.where(F.col("label") == label).agg(F.avg("flow_duration")).first()[0]
        assert mean == pytest.approx(truth, rel=1e-9)


def test_demo_run_uses_the_sample(spark, mid_dir):
    rows = jobs.profile_flows_demo(spark, mid_dir).collect()
    sample = jobs.stratified_sample(spark, mid_dir)
    counts = {r["label"]: r["n_rows"] for r in lab.label_counts(sample).collect()}
    sums = {}
    for r in rows:
        sums[r["label"]] = sums.get(r["label"], 0) + r["n_rows"]
    assert sums and all(sums[k] == counts[k] for k in sums)


def test_benign_only_preset_has_no_recommendations(spark):
    rows = [("BENIGN", float(i % 7), float(i % 5), float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "label string, flow_duration double, destination_port double, total_fwd_packets double")
    run = pipeline.profile_flows(df, features=("flow_duration",), labels=("ATTACK", "BENIGN"))
    assert run.stability.count() == run.centroids.count() > 0
    assert run.recommendations.count() == 0
    run.release()


def test_no_label_fails_before_work(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    with pytest.raises(ValueError, match="label column is missing"):
        pipeline.profile_flows(df)


def test_ingest_parquet_counts(spark, small_dir):
    got = {r["label"]: r["n_rows"] for r in jobs.ingest_flow_parquet(spark, small_dir).collect()}
    expected = {r["label"]: r["n_rows"] for r in jobs.label_counts(spark, small_dir).collect()}
    assert got == expected
