"""Names, label lookup, feature choice, constants and missing values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flowprofiler.functions.names import normalize_name, normalized_names
from flowprofiler.operators import prepare
from flowprofiler.plans import jobs
from flowprofiler.sources import readers


def test_normalize_name_examples():
    assert normalize_name(" Label ") == "label"
    assert normalize_name("Flow Bytes/s") == "flow_bytes_s"
    assert normalize_name("Fwd.Header Length") == "fwd_header_length"
    assert normalize_name(normalize_name("Flow Bytes/s")) == "flow_bytes_s"


def test_name_clash_names_both_columns():
    with pytest.raises(ValueError, match="'a b'.*'a.b'"):
        normalized_names(["a b", "a.b"])


def test_missing_label_fails(spark):
    df = spark.createDataFrame([(1, 2.0)], "id int, x double")
    with pytest.raises(ValueError, match="label column is missing"):
        prepare.require_label(df)


def test_label_found_whatever_case_and_padding(spark):
    df = spark.createDataFrame([("a", 1.0)], "` Label ` string, x double")
    assert prepare.require_label(df) == " Label "


def _dirty(spark):
    # Made-up flows with the faults a collector export can carry.
    rows = []
    for i in range(1, 61):
        duration = None if i % 17 == 0 else float(i)
        rate = float("nan") if i % 19 == 0 else (float("inf") if i % 23 == 0 else float(i * 2))
        const = None if i % 2 == 0 else 5
        rows.append((i, "ATTACK" if i % 3 else "BENIGN", duration, rate, i * 10, const, None, "tcp"))
    return spark.createDataFrame(
        rows,
        "flow_id bigint, ` Label ` string, `Flow Duration` double, `Flow Bytes/s` double, "
        "`Fwd.Header Length` bigint, `Const Flag` int, `Empty` double, `Protocol` string",
    )


def test_dirty_flows_cleaning(spark):
    df = prepare.normalize_columns(_dirty(spark))
    assert df.columns == [
        "flow_id", "label", "flow_duration", "flow_bytes_s", "fwd_header_length", "const_flag", "empty", "protocol",
    ]
    plan = prepare.fit_cleaning(df, exclude=("flow_id",))
    # bigint and string columns are not candidates; constant and all-NULL ones are dropped.
    assert [n for n, _ in plan.candidates] == ["flow_duration", "flow_bytes_s", "const_flag", "empty"]
    assert plan.kept == ("flow_duration", "flow_bytes_s")
    assert set(plan.dropped) == {"const_flag", "empty"}
    cleaned = prepare.clean_flows(df, plan).collect()
    assert len(cleaned) == 60
    values = [r["flow_bytes_s"] for r in cleaned] + [r["flow_duration"] for r in cleaned]
    assert all(v is not None and math.isfinite(v) for v in values)
    by_id = {i + 1: r for i, r in enumerate(prepare.clean_flows(df.orderBy("flow_id"), plan).collect())}
    assert by_id[17]["flow_duration"] == 0.0
    assert by_id[19]["flow_bytes_s"] == 0.0
    assert by_id[23]["flow_bytes_s"] == 0.0


def test_numeric_types_option_keeps_bigint(spark):
    df = prepare.normalize_columns(_dirty(spark))
    feats = [n for n, _ in prepare.numeric_features(df, feature_types=("numeric",), exclude=("flow_id",))]
    assert "fwd_header_length" in feats


def test_statistics_laws(spark, small_dir):
    stats = jobs.feature_quality_profile(spark, small_dir).collect()
    n = spark.read.parquet(f"{small_dir}/flow_records.parquet").count()
    types = dict(prepare.numeric_features(jobs.flows(spark, small_dir)))
    for r in stats:
        assert min(r["n_null"], r["n_nan"], r["n_pos_inf"], r["n_neg_inf"]) >= 0
        assert r["n_null"] + r["n_nan"] + r["n_pos_inf"] + r["n_neg_inf"] <= n
        if types[r["column_name"]].simpleString() == "int":
            assert r["n_nan"] == r["n_pos_inf"] == r["n_neg_inf"] == 0
    for r in jobs.feature_stddev(spark, small_dir).collect():
        if r["stddev_samp"] is not None:
            assert r["stddev_samp"] >= r["stddev_pop"] - 1e-12 >= -1e-12


def test_fill_missing_replaces_everything(spark, odd_dir):
    for r in jobs.fill_missing(spark, odd_dir).collect():
        assert math.isfinite(r["sum_after"])
        assert 0 <= r["n_filled"] <= r["n_rows"]


def test_scaled_columns_have_unit_sample_stddev(spark, small_dir):
    scaled = jobs.scale_features(spark, small_dir)
    width = len(scaled.first()["scaled"])
    sd = scaled.select(*[F.stddev_samp(F.col("scaled")[i]).alias(f"s{i}") for i in range(width)]).first()
    assert all(abs(sd[f"s{i}"] - 1.0) < 1e-9 for i in range(width))


def test_assembled_vectors_are_clean(spark, odd_dir):
    df = jobs.assemble_features(spark, odd_dir)
    lengths = {len(r["features"]) for r in df.select("features").collect()}
    assert len(lengths) == 1
    bad = df.where(F.exists("features", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))).count()
    assert bad == 0


def test_preset_selection_keeps_exact_labels(spark, odd_dir):
    df = jobs.preset_selection(spark, odd_dir)
    assert {r["label"] for r in df.select("label").distinct().collect()} <= {"ATTACK", "BENIGN"}
    legacy = spark.read.parquet(f"{odd_dir}/legacy_flows.parquet")
    assert df.count() == legacy.where(F.col("label").isin("ATTACK", "BENIGN")).count()


def test_schema_report_counts_nulls_not_nan(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), "x")], "a double, b string")
    rows = {r["column_name"]: r for r in readers.schema_report(df).collect()}
    assert rows["a"]["n_null"] == 0 and rows["b"]["n_null"] == 1
    assert rows["a"]["data_type"] == "double" and rows["a"]["n_rows"] == 2


def test_compact_partitioned_write_keeps_every_row(spark, small_dir):
    from flowprofiler.sources import writers
    from flowprofiler.sources.storage import fresh_folder

    out = fresh_folder(spark, "compact-test")
    got = writers.ingest_flows(spark, f"{small_dir}/flow_records.parquet", out, compact=True)
    expected = jobs.label_counts(spark, small_dir)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
