"""Profiles, projections and stability on hand-checkable inputs and on the flow tables."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowprofiler.operators import labels, profiles
from flowprofiler.plans import jobs
from tests.conftest import data_dir

CENTRES = [(0.0, 0.0), (0.0, 100.0), (100.0, 0.0)]


def _blobs(spark, extra=()):
    rows = [("blob", [cx + dx, cy + dy]) for cx, cy in CENTRES for dx in (-1, 1) for dy in (-1, 1)]
    return spark.createDataFrame(rows + list(extra), "label string, scaled array<double>")


def test_blobs_are_recovered(spark):
    model = profiles.fit_profiles(_blobs(spark).cache(), k=3, seed=42)
    found = sorted(tuple(np.round(c, 6)) for c in model.select(3)["blob"])
    assert found == sorted(CENTRES)
    summary = model.summary(spark, 3).collect()
    assert sorted(r["n_rows"] for r in summary) == [4, 4, 4]
    assert all(abs(r["within_ss"] - 8.0) < 1e-9 for r in summary)


def test_profile_ids_follow_lexicographic_centroid_order(spark):
    model = profiles.fit_profiles(_blobs(spark).cache(), k=3, seed=7)
    centres = [tuple(c) for c in model.select(3)["blob"]]
    assert centres == sorted(centres)


def test_duplicates_give_fewer_centres(spark):
    rows = [("d", [1.0, 1.0])] * 4 + [("d", [2.0, 2.0])] * 2
    model = profiles.fit_profiles(spark.createDataFrame(rows, "label string, scaled array<double>"), k=3)
    assert len(model.select(3)["d"]) == 2
    assert sorted(r["n_rows"] for r in model.summary(spark, 3).collect()) == [2, 4]


def test_groups_are_fitted_independently(spark):
    shifted = [("other", [x + 1000.0, y]) for _, (x, y) in [(None, c) for c in CENTRES]]
    df = _blobs(spark, extra=shifted).cache()
    model = profiles.fit_profiles(df, k=3)
    assert set(model.select(3)) == {"blob", "other"}
    assert len(model.select(3)["other"]) == 3


def test_assignment_matches_fitted_sizes(spark):
    df = _blobs(spark).cache()
    model = profiles.fit_profiles(df, k=3)
    assigned = profiles.assign_profiles(df, model.select(3))
    counts = {r["profile_id"]: r["count"] for r in assigned.groupBy("profile_id").count().collect()}
    assert counts == {0: 4, 1: 4, 2: 4}


def test_tiny_label_is_not_eligible(spark):
    flows = spark.createDataFrame([("big",)] * 12 + [("tiny",)] * 2, "label string")
    got = {r["label"]: r["eligible"] for r in labels.eligible_labels(labels.label_counts(flows)).collect()}
    assert got == {"big": True, "tiny": False}


def test_index_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "label string")
    got = {r["value"]: r["idx"] for r in labels.index_strings(df).collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def test_many_values_are_indexed_in_several_ranges(spark):
    """Most values are equally frequent, so the ranges have to part them by name."""
    rng = np.random.default_rng(1)
    names = [f"v{i}" for i in range(3000)] + [f"v{i}" for i in rng.integers(0, 40, 500)] + [None] * 5
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = labels.index_strings(spark.createDataFrame([(n,) for n in names], "label string"))
    found = {r["value"]: (r["n_rows"], r["idx"]) for r in table.collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    counts = Counter(n for n in names if n)
    assert found == {v: (counts[v], i) for i, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))}
    assert labels.index_strings(spark.createDataFrame([], "label string")).count() == 0


@pytest.mark.parametrize("job", ["decode_indexes", "fit_recommender", "recommend_from_ratings", "recommender_backtest", "profile_refit_stability", "fit_profiles"])
def test_jobs_leave_nothing_cached(spark, small_dir, job):
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = set(cached())
    assert getattr(jobs, job)(spark, small_dir).count() > 0
    assert set(cached()) <= before


def test_projection_axes_are_orthonormal(spark, small_dir):
    rows = jobs.fit_projection(spark, small_dir).collect()
    by = {}
    for r in rows:
        by.setdefault(r["label"], {}).setdefault(r["component"], {})[r["feature"]] = r["loading"]
    for comps in by.values():
        a1 = np.array([comps[1][f] for f in sorted(comps[1])])
        assert abs(np.linalg.norm(a1) - 1) < 1e-9
        assert a1[np.argmax(np.abs(a1))] > 0
        if 2 in comps:
            a2 = np.array([comps[2][f] for f in sorted(comps[2])])
            assert abs(float(a1 @ a2)) < 1e-9


def test_perturbed_noise_statistics(spark, small_dir):
    pts = jobs.perturb_centroids(spark, small_dir)
    cents = {
        (r["label"], r["profile_id"]): r["centroid"]
        for r in jobs._catalogue_centroids(spark, small_dir).collect()
    }
    noise = {}
    for r in pts.collect():
        c = cents[(r["label"], r["profile_id"])]
        noise.setdefault((r["label"], r["profile_id"]), []).append(np.array(r["point"]) - np.array(c))
    for arr in noise.values():
        arr = np.vstack(arr)
        assert arr.shape[0] == 500
        assert np.all(np.abs(arr.mean(axis=0)) < 0.04)
        assert np.all(np.abs(arr.std(axis=0, ddof=1) - 0.2) < 0.03)


def test_choose_k_sweep_laws(spark, small_dir):
    rows = jobs.choose_k_sweep(spark, small_dir).collect()
    totals = {}
    for r in rows:
        assert 0 <= r["cost"] <= r["total_ss"] + 1e-9
        assert r["n_clusters"] <= r["k"]
        totals.setdefault(r["label"], set()).add(r["total_ss"])
    assert all(len(v) == 1 for v in totals.values())


def test_fit_profiles_sizes_sum_to_label_rows(spark, small_dir):
    fitted = jobs.fit_profiles(spark, small_dir)
    counts = {r["label"]: r["n_rows"] for r in jobs.top_attack_labels(spark, small_dir).collect()}
    sums = {r["label"]: r["n"] for r in fitted.groupBy("label").agg(F.sum("n_rows").alias("n")).collect()}
    assert sums == {k: v for k, v in counts.items() if v >= 3}
    assert fitted.where("n_rows < 1 OR within_ss < 0").count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_catalogue_assignment_is_nearest(spark, request, folder):
    path = request.getfixturevalue(folder)
    assigned = jobs.assign_profiles(spark, path)
    cents = jobs.latest_signatures(spark, path).where("complete").collect()
    labels_in = {r["label"] for r in cents}
    got = {r["label"] for r in assigned.select("label").distinct().collect()}
    assert got <= labels_in
    assert assigned.where(F.col("distance") < 0).count() == 0


def test_centroids_are_means_of_their_rows(spark):
    """Every coordinate, however small, is the mean over the rows nearest to its centre."""
    points, plan = jobs._profiled_points(spark, data_dir("sf0.1"))
    centres = profiles.fit_profiles(points, k=3, seed=42, row_id="flow_uid").select(3)
    assigned = profiles.assign_profiles(points, centres)
    means = assigned.groupBy("label", "profile_id").agg(F.array(*[F.avg(F.col("scaled")[i]) for i in range(len(plan.kept))]).alias("mean")).collect()
    points.unpersist()
    assert len(means) == sum(map(len, centres.values()))
    for r in means:
        assert np.allclose(centres[r["label"]][r["profile_id"]], r["mean"], rtol=1e-4, atol=1e-12)


@pytest.mark.parametrize("border_rows", [0, 60, 10_000])
def test_passes_with_border_rows_equal_plain_ones(spark, monkeypatch, border_rows):
    """Rows settled between the passes give the fit that plain k-means reaches from the same start."""
    monkeypatch.setattr(profiles, "BORDER_ROWS", border_rows)
    rng = np.random.default_rng(4)
    points = {g: rng.normal(size=(700, 3)) * (1, 2, 0.1) for g in "ab"}
    frame = spark.createDataFrame([(g, i, x.tolist()) for g, p in points.items() for i, x in enumerate(p)], "label string, id int, scaled array<double>")
    start = {g: p[:4] for g, p in points.items()}
    monkeypatch.setattr(profiles, "_weighted_sample", lambda pts, *_: {g: (start[g], np.ones(4)) for g in start})
    monkeypatch.setattr(profiles, "_sample_centres", lambda p, *_: p)
    found = profiles.fit_profiles(frame.cache(), k=4, max_iter=200, row_id="id").select(4)
    for g, p in points.items():
        c = start[g]
        for _ in range(300):
            owner = ((p[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)
            c = np.array([p[owner == j].mean(axis=0) for j in range(4)])
        assert np.allclose(found[g], c[np.lexsort(c.T[::-1])], rtol=1e-3, atol=1e-4)


def test_fit_does_not_depend_on_partitions(spark, small_dir):
    points, _ = jobs._profiled_points(spark, small_dir)
    one, other = (profiles.fit_profiles(points.repartition(n), row_id="flow_uid").select(3) for n in (1, 7))
    assert one.keys() == other.keys() and all(np.allclose(one[g], other[g]) for g in one)


def test_catalogue_match_is_brute_force_nearest(spark):
    from flowprofiler.operators import signatures

    fitted = spark.createDataFrame(
        [("L", 0, ["a", "b", "c"], [0.0, 0.0, 9.0]), ("L", 1, ["a", "b", "c"], [5.0, 5.0, 9.0]), ("M", 0, ["a"], [1.0])],
        "label string, profile_id int, features array<string>, centroid array<double>",
    )
    published = spark.createDataFrame(
        [("L", 0, ["a", "b"], [4.0, 4.0]), ("L", 2, ["a", "b"], [0.5, 0.0]), ("N", 0, ["a"], [0.0])],
        "label string, profile_id int, features array<string>, centroid array<double>",
    )
    got = {(r["label"], r["profile_id"]): (r["catalogue_profile_id"], r["n_shared"], r["distance"])
           for r in signatures.match_catalogue(fitted, published).collect()}
    assert set(got) == {("L", 0), ("L", 1)}
    assert got[("L", 0)][:2] == (2, 2) and abs(got[("L", 0)][2] - 0.5) < 1e-12
    assert got[("L", 1)][:2] == (0, 2) and abs(got[("L", 1)][2] - np.sqrt(2.0)) < 1e-12
