"""Merged captures, episodes, host context and outliers: cases made up for the tests, and laws on the tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowprofiler.operators import activity, captures, outliers
from flowprofiler.plans import jobs

START = dt.datetime(2026, 3, 2, 12)


def test_legacy_times(spark):
    cases = {
        "6/03/2026 21:15:50": "2026-03-06 21:15:50", "06/3/2026 1:2:3": "2026-03-06 01:02:03", "29/02/2024 0:00:00": "2024-02-29 00:00:00",
        "29/02/2026 0:00:00": None, "3/13/2026 0:00:00": None, "6/03/2026 24:00:00": None, "6/03/2026 21:15:60": None,
        "2026-03-06 21:15:50": None, "6/03/2026 21:15": None, " 6/03/2026 21:15:50": None, "6/03/2026 21:15:50\n": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", captures.legacy_time(F.col("t")).cast("string").alias("read"))
    assert {r["t"]: r["read"] for r in rows.collect()} == cases


def test_spelling_of_most_flows_wins(spark):
    rows = spark.createDataFrame([(v,) for v in ["Scan", "scan ", " scan", "DoS", "dos", None]], "label string")
    assert {tuple(r) for r in captures.label_spellings(rows).collect()} == {("scan", "scan"), ("dos", "DoS")}


def test_unreadable_rows_are_set_aside(spark, small_dir):
    flows, legacy = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("flow_records", "legacy_flows"))
    broken = legacy.withColumn("timestamp", F.when(F.col("record_no") % 3 == 0, "yesterday").otherwise(F.col("timestamp")))
    merged, unreadable = captures.merge_captures(flows, broken)
    assert unreadable.count() == broken.where("timestamp = 'yesterday'").count() > 0
    assert merged.count() + unreadable.count() == flows.select("flow_uid").distinct().count() + legacy.count()


def test_episode_borders(spark):
    """A long early flow bridges a pause; exactly ten minutes still belong together."""
    minutes = [(0, 25), (5, 0), (35, 0), (45.1, 0), (46, -5), (46, None)]
    rows = [
        (i, "h", f"s{i % 2}", "scan", START + dt.timedelta(minutes=m), None if d is None else int(d * 60e6), 1.0, float("nan"))
        for i, (m, d) in enumerate(minutes)
    ]
    schema = "flow_uid long, dst_ip string, src_ip string, label string, timestamp timestamp, flow_duration long, fwd_packets_length_total double, bwd_packets_length_total double"
    flows = spark.createDataFrame(rows + rows[:2], schema)
    found = sorted(tuple(r) for r in activity.attack_episodes(flows).collect())
    at = lambda m: START + dt.timedelta(minutes=m)
    assert found == [("h", "scan", at(0), at(35), 3, 2, 3.0), ("h", "scan", at(45.1), at(46), 3, 2, 3.0)]
    assert activity.attack_episodes(flows.limit(0)).count() == 0


@pytest.mark.parametrize("part", [1_000_000, 7_000_000])
def test_context_borders(spark, part, monkeypatch):
    """Exactly a minute counts, a microsecond more does not, whatever the slices that a host's flows are cut into."""
    monkeypatch.setattr(activity, "SLICE", part)
    offsets = [0, 0, 60_000_000, 60_000_001, 200_000_000]
    rows = [(i, START + dt.timedelta(microseconds=o), f"s{i % 2}", "h", i) for i, o in enumerate(offsets)]
    flows = spark.createDataFrame(rows, "flow_uid long, timestamp timestamp, src_ip string, dst_ip string, destination_port int")
    found = sorted(tuple(r) for r in activity.host_context(flows).collect())
    assert found == [(0, 2, 2, 1, 1, 1), (1, 2, 2, 1, 1, 1), (2, 3, 2, 2, 1, 2), (3, 2, 2, 1, 1, 1), (4, 1, 1, 1, 1, 1)]


def test_context_needs_one_running_sum_for_each_side(spark):
    """Most hosts have few flows, so a window for each host, value and slice would take most of the time."""
    rng = random.Random(5)
    rows = [(i, START + dt.timedelta(seconds=rng.choice([rng.uniform(0, 900), rng.randrange(0, 900, 60)])), f"s{rng.randrange(4)}", f"h{rng.randrange(3)}", rng.randrange(3)) for i in range(400)]
    flows = spark.createDataFrame(rows, "flow_uid long, timestamp timestamp, src_ip string, dst_ip string, destination_port int")
    found = activity.host_context(flows)
    assert sum(line.lstrip(" +-:").startswith("Window ") for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines()) == 2
    expected = []
    for uid, at, source, target, _ in rows:
        recent = [r for r in rows if dt.timedelta(0) <= at - r[1] <= dt.timedelta(seconds=60)]
        to_host, from_source = [r for r in recent if r[3] == target], [r for r in recent if r[2] == source]
        expected.append((uid, len(to_host), len({r[2] for r in to_host}), len(from_source), len({r[3] for r in from_source}), len({r[4] for r in from_source})))
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_equal_flows_are_no_outliers(spark):
    schema = "flow_uid long, label string, profile_id int, distance double, features array<double>, scaled array<double>"
    rows = [(i, "a", 0, 0.1, [1.0, 1.0], [0.1, 0.1]) for i in range(30)] + [(i, "b", 0, 0.1, [1.0, 1.0], [0.1, 0.1]) for i in range(30, 60)]
    rows += [(60, "b", 0, 9.0, [90.0, 90.0], [9.0, 9.0])] * 2
    centroids = spark.createDataFrame([("a", 0, [0.1, 0.1]), ("b", 0, [0.1, 0.1])], "label string, profile_id int, centroid array<double>")
    found = outliers.profile_outliers(spark.createDataFrame(rows, schema), centroids, ["y", "x"]).collect()
    assert [(r["flow_uid"], r["feature"], r["value"]) for r in found] == [(60, "x", 90.0)]
    assert found[0]["profile_mean"] == pytest.approx((30 + 180) / 32)


def test_outliers_of_the_tables(spark, mid_dir):
    found = jobs.profile_outliers(spark, mid_dir).toPandas()
    sizes = {(r["label"], r["profile_id"]): r["n_rows"] for r in jobs.fit_profiles(spark, mid_dir).collect()}
    assert len(found) and found["flow_uid"].is_unique and (found["distance"] > 0).all()
    for profile, n in found.groupby(["label", "profile_id"]).size().items():
        assert n <= sizes[profile] / 10
    flows = spark.read.parquet(f"{mid_dir}/flow_records.parquet").dropDuplicates(["flow_uid"]).toPandas().set_index("flow_uid")
    assert all(flows.loc[r.flow_uid, r.feature] == r.value or r.value == 0 for r in found.itertuples())


def test_detection_across_captures(spark, mid_dir):
    found = jobs.cross_capture_detection(spark, mid_dir).toPandas()
    sizes = {r["capture"]: r["count"] for r in jobs.merge_captures(spark, mid_dir).where("label IS NOT NULL").groupBy("capture").count().collect()}
    assert found.groupby(["trained_on", "tested_on"])["n_flows"].sum().to_dict() == {(a, b): n for a in sizes for b, n in sizes.items()}
    own = found[found["trained"]]
    assert (own["trained_on"] == own["tested_on"]).all() and set(own["trained_on"]) == set(sizes)
    for _, rows in own.groupby("trained_on"):
        right = rows.loc[rows["is_attack"] == rows["predicted_attack"], "n_flows"].sum()
        assert right >= rows.groupby("is_attack")["n_flows"].sum().max()
