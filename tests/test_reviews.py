"""Jobs that check the models, publish them, or turn them into work lists."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flowprofiler.operators import profiles, recommend, signatures
from flowprofiler.plans import jobs
from flowprofiler.sources import writers
from flowprofiler.sources.storage import fresh_folder


def test_every_flow_gets_a_learned_label(spark, odd_dir):
    rows = jobs.classify_flows(spark, odd_dir).collect()
    counts = {r["label"]: r["n_rows"] for r in jobs.label_counts(spark, odd_dir).collect()}
    found: dict = {}
    for r in rows:
        found[r["label"]] = found.get(r["label"], 0) + r["n_rows"]
    assert found == counts
    trained = [r for r in rows if r["trained"]]
    learned = {r["label"] for r in trained}
    assert None not in learned and {r["predicted_label"] for r in rows} <= learned
    right = sum(r["n_rows"] for r in trained if r["label"] == r["predicted_label"])
    assert right >= max(sum(r["n_rows"] for r in trained if r["label"] == name) for name in learned)


def test_adjusted_rand_by_hand(spark):
    # 'mixed' has rows (0,0) (0,1) (1,1) (1,1): index 1, both groupings 2 and 3 pairs of 6, chance 1.
    counts = [("same", 0, 1, 5), ("same", 1, 0, 3), ("one", 0, 0, 4), ("mixed", 0, 0, 1), ("mixed", 0, 1, 1), ("mixed", 1, 1, 2)]
    found = dict(map(tuple, profiles.adjusted_rand(spark.createDataFrame(counts, "label string, a int, b int, n long")).collect()))
    assert found == {"same": 1.0, "one": 1.0, "mixed": 0.0}


def test_refit_of_clear_clusters_agrees_and_tiny_halves_are_left_out(spark):
    rows = [("clear", "AB"[i // 3 % 2], [100.0 * (i % 3) + 0.01 * i, 0.0]) for i in range(60)] + [("tiny", "A", [float(i), 0.0]) for i in range(4)]
    points = spark.createDataFrame(rows, "label string, half string, scaled array<double>").cache()
    found = {r["label"]: tuple(r)[1:] for r in profiles.refit_agreement(points, "half", dim=2).collect()}
    assert found == {"clear": (60, 3, 3, 1.0), "tiny": (4, 3, 0, None)}


def test_a_version_is_published_once_beside_the_others(spark):
    old = [(7, "v1", "DoS ", 0, "x", None, datetime(2999, 1, 1)), (9, "v2", "DoS", 0, "x", 1.0, datetime(2020, 1, 1))]
    catalogue = spark.createDataFrame(old, "signature_id long, model_version string, label string, profile_id int, feature string, coord double, published_at timestamp")
    fitted = spark.createDataFrame([("DoS", 0, ["x", "y"], [3.0, 4.0]), (" DoS", 0, ["x", "y"], [5.0, 6.0])], "label string, profile_id int, features array<string>, centroid array<double>")
    root = fresh_folder(spark, "tests")
    writers.publish_snapshot(signatures.add_version(catalogue, fitted, "v2"), root)
    again = writers.publish_snapshot(signatures.add_version(writers.latest_snapshot(spark, root), fitted, "v2"), root)
    rows = sorted(map(tuple, again.collect()))
    assert rows[0] == old[0]
    assert [r[:6] for r in rows[1:]] == [(8, "v2", "DoS", 0, "x", 3.0), (9, "v2", "DoS", 0, "y", 4.0)]
    assert rows[1][6] == rows[2][6] > old[0][6]


def test_a_failed_publication_leaves_the_last_snapshot(spark):
    root = fresh_folder(spark, "tests")
    writers.publish_snapshot(spark.range(3).toDF("n"), root)
    with pytest.raises(Exception, match="made to fail"):
        writers.publish_snapshot(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("n")), root)
    assert writers.latest_snapshot(spark, root).count() == 3
    assert writers.publish_snapshot(spark.range(4).toDF("n"), root).count() == 4


def test_backtest_scores_known_pairs_only(spark):
    schema = "profile_key string, action string, rating double"
    train = spark.createDataFrame([("a_p0", "X", 0.2), ("a_p0", "X", 0.4), ("b_p0", "Y", 0.9)], schema)
    held = spark.createDataFrame([("b_p0", "X", 0.8), ("new_p0", "X", 0.5), ("a_p0", "Z", 0.5)], schema)
    actions = spark.createDataFrame([("X",), ("Y",), ("Z",), ("W",)], "action string")
    found = {r["action"]: r for r in recommend.backtest(train, held, actions).collect()}
    assert {a: tuple(r)[1:4] for a, r in found.items()} == {"X": (2, 2, 1), "Y": (1, 0, 0), "Z": (0, 1, 0), "W": (0, 0, 0)}
    assert found["X"]["rmse_mean"] == pytest.approx(0.5) and found["X"]["rmse_model"] >= 0
    assert found["Z"]["rmse_model"] is None and found["Y"]["rmse_mean"] is None
    assert recommend.backtest(train.limit(0), held, actions).agg(F.sum("n_scored")).first()[0] == 0


def test_host_worklist_counts_each_flow_once(spark):
    early, late = datetime(2026, 3, 1), datetime(2026, 3, 2)
    flows = [(1, "h", "s1", late, "DoS", 0), (1, "h", "s1", late, "DoS", 0), (2, "h", "s1", early, "DoS", 0), (3, "h", "s2", late, "DoS", 0), (4, "g", "s1", late, "Scan", 1)]
    assigned = spark.createDataFrame(flows, "flow_uid long, dst_ip string, src_ip string, timestamp timestamp, label string, profile_id int")
    best = spark.createDataFrame([(" dos_p0", 2, "B"), (" dos_p0", 1, "C")], "profile_key string, rank int, action string")
    found = sorted(map(tuple, recommend.host_worklist(assigned, best).collect()))
    assert found == [("g", "Scan", 1, 1, 1, late, late, []), ("h", "DoS", 0, 3, 2, early, late, ["C", "B"])]


def test_host_worklist_covers_all_assigned_attack_flows(spark, odd_dir):
    assigned = jobs.assign_profiles(spark, odd_dir).where(~F.lower("label").contains("benign"))
    assert jobs.host_mitigation_worklist(spark, odd_dir).agg(F.sum("n_flows")).first()[0] == assigned.select("flow_uid").distinct().count()


def test_fingerprint_means_add_up_to_those_of_the_label(spark, small_dir):
    rows = jobs.profile_flows_full_fingerprints(spark, small_dir).collect()
    assert len({tuple(r["features"]) for r in rows}) == 1
    first = rows[0]["features"][0]
    value = F.col(first).cast("double")
    clean = F.when(value.isNull() | F.isnan(value) | (F.abs(value) == float("inf")), 0.0).otherwise(value)
    flows = jobs.flows(spark, small_dir).groupBy("label").agg(F.count("*").alias("n"), F.sum(clean).alias("total"))
    expected = {r["label"]: (r["n"], r["total"]) for r in flows.collect()}
    for label in {r["label"] for r in rows}:
        mine = [r for r in rows if r["label"] == label]
        assert sum(r["n_rows"] for r in mine) == expected[label][0]
        assert sum(r["n_rows"] * r["means"][0] for r in mine) == pytest.approx(expected[label][1])
