"""Edge cases of the cleaning, label-choice and sampling rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowprofiler.operators import labels, prepare


def test_constant_decided_before_filling(spark):
    # [5, NULL, 5] is constant before filling; [1, NaN, 1] too, since NaN counts as missing.
    df = spark.createDataFrame(
        [("a", 5, 1.0, 1.0), ("a", None, float("nan"), 2.0), ("b", 5, 1.0, 3.0)],
        "label string, c int, d double, e double",
    )
    plan = prepare.fit_cleaning(df)
    assert plan.dropped == ("c", "d") and plan.kept == ("e",)


def test_zero_and_null_column_is_dropped(spark):
    df = spark.createDataFrame([("a", 0.0, 1.0), ("a", None, 2.0)], "label string, z double, e double")
    assert prepare.fit_cleaning(df).dropped == ("z",)


def test_scales_use_every_label(spark):
    rows = [("p", float(i)) for i in range(10)] + [("q", float(100 + i)) for i in range(10)]
    df = spark.createDataFrame(rows, "label string, x double")
    plan = prepare.fit_cleaning(df)
    expected = df.agg(F.stddev_samp("x")).first()[0]
    assert abs(plan.scales["x"] - expected) < 1e-12


def test_benign_rules(spark):
    # Made-up label counts: exact-lower 'benign' leaves the pool, padded spellings stay.
    rows = [("Benign",)] * 9 + [("BENIGN",)] * 8 + [("benign ",)] * 7 + [("DoS",)] * 6 + [(None,)] * 20
    counts = labels.label_counts(spark.createDataFrame(rows, "label string"))
    got = [r["label"] for r in labels.top_attack_labels(counts).collect()]
    assert got == ["benign ", "DoS"]


def test_count_ties_break_by_label(spark):
    rows = [("b",)] * 3 + [("a",)] * 3 + [("c",)] * 3 + [("d",)] * 5
    counts = labels.label_counts(spark.createDataFrame(rows, "label string"))
    got = [(r["rank"], r["label"]) for r in labels.top_attack_labels(counts, n=3).orderBy("rank").collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]


def test_pool_is_cut_before_benign_is_removed(spark):
    rows = []
    for i, name in enumerate(["Benign", "l1", "l2", "l3", "l4", "l5", "l6", "l7"]):
        rows += [(name,)] * (100 - i)
    counts = labels.label_counts(spark.createDataFrame(rows, "label string"))
    got = [r["label"] for r in labels.top_attack_labels(counts).orderBy("rank").collect()]
    assert got == ["l1", "l2", "l3", "l4", "l5", "l6"]


def test_label_cast_to_string(spark):
    from flowprofiler.plans import pipeline

    df = spark.createDataFrame([(1, 2.0)], "Label int, x double")
    out = pipeline.prepare_flows(df)
    assert dict(out.dtypes)["label"] == "string"
