"""Stored tables and streams: labels come back unchanged, merged windows lose nothing, and large catalogues score alike."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flowprofiler.operators import signatures
from flowprofiler.sources import writers
from flowprofiler.streaming import flows as streams


def test_empty_and_null_labels_stay_apart(spark, tmp_path):
    rows = [("", 1.0), ("", 2.0), (None, 3.0), ("a", None)]
    source = str(tmp_path / "in")
    spark.createDataFrame(rows, "label string, x double").write.parquet(source)
    counts = writers.ingest_flows(spark, source, str(tmp_path / "out"))
    assert {r["label"]: r["n_rows"] for r in counts.collect()} == {"": 2, None: 1, "a": 1}

    schema = spark.read.parquet(source).schema
    streams.ingest_flows(spark, source, schema, str(tmp_path / "stream"), str(tmp_path / "checkpoint"))
    stored = streams.ingested_summary(spark, str(tmp_path / "stream"), schema)
    assert {r["label"]: (r["n_rows"], r["n_filled"]) for r in stored.collect()} == {"": (2, 0), None: (1, 0), "a": (1, 1)}


def test_window_sums_survive_merging(spark, tmp_path):
    start = datetime.datetime(2026, 1, 1)
    source = str(tmp_path / "in")
    columns = "timestamp timestamp, label string, fwd_packets_length_total double, bwd_packets_length_total double"
    for i in range(7):
        rows = [(start + datetime.timedelta(minutes=5 * (i % 3)), "a", float(i), None), (start, None, 1.0, 1.0)]
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(source)
    schema = spark.read.parquet(source).schema
    table = str(tmp_path / "out")
    streams.windowed_label_volume(spark, source, schema, table, str(tmp_path / "checkpoint"), files_per_batch=1, merge_every=3)
    assert writers.snapshot_numbers(spark, table) and max(writers.snapshot_numbers(spark, table)) == 2
    got = {(r["window_start"], r["label"]): (r["n_flows"], r["n_bytes"]) for r in streams.window_volume_result(spark, table).collect()}
    later = start + datetime.timedelta(minutes=10)
    assert got == {(start, "a"): (5, 0 + 1 + 3 + 4 + 6), (later, "a"): (2, 2 + 5), (start, None): (7, 14.0)}


def test_running_counts_stay_readable_when_a_write_fails(spark, tmp_path, monkeypatch):
    """Made-up arrivals: the second batch fails half-way, readers keep the first one's counts, and a restart completes it."""
    source, table, checkpoint = (str(tmp_path / name) for name in ("in", "counts", "checkpoint"))
    arrive = lambda labels: spark.createDataFrame([(x,) for x in labels], "label string").coalesce(1).write.mode("append").parquet(source)
    counts = lambda: {r["label"]: r["n_rows"] for r in writers.latest_snapshot(spark, table).collect()}
    arrive("aab")
    schema = spark.read.parquet(source).schema
    streams.label_counts(spark, source, schema, table, checkpoint)
    assert counts() == {"a": 2, "b": 1}

    arrive("bc")
    def failing(root):
        def write(batch, epoch_id):
            batch.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/snapshot-{epoch_id:08d}")
            raise RuntimeError("the writer died")

        return write

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(streams, "_publish_each_batch", failing)
        streams.label_counts(spark, source, schema, table, checkpoint)
    assert counts() == {"a": 2, "b": 1}
    streams.label_counts(spark, source, schema, table, checkpoint)
    assert counts() == {"a": 2, "b": 2, "c": 1}


def test_catalogue_scoring_does_not_depend_on_its_size(spark, monkeypatch):
    centroids = spark.createDataFrame(
        [("a", 0, ["x", "y"], [0.0, 0.0]), ("a", 1, ["x", "y"], [4.0, 0.0]), ("b", 7, ["gone", "y"], [9.0, 1.0])],
        "label string, profile_id int, features array<string>, centroid array<double>",
    )
    flows = spark.createDataFrame(
        [("a", [1.0, 0.0]), ("a", [2.0, 0.0]), ("a", [4.0, 3.0]), ("b", [5.0, 3.0]), ("c", [0.0, 0.0]), (None, [0.0, 0.0])],
        "label string, scaled array<double>",
    )
    profiles = signatures.profiles_by_label(centroids, ["x", "y"])
    expected = [("a", 0, 1.0), ("a", 0, 2.0), ("a", 1, 3.0), ("b", 7, 2.0)]  # the tie goes to profile 0
    for labels, unrolled in ((1_000, 200), (1_000, 0), (0, 200)):
        monkeypatch.setattr(signatures, "FILTERED_LABELS", labels)
        monkeypatch.setattr(signatures, "UNROLLED_COORDINATES", unrolled)
        got = signatures.score_against_catalogue(flows, profiles).select("label", "profile_id", "distance")
        assert sorted(tuple(r) for r in got.collect()) == expected


def test_delivery_audit_counts_lost_and_repeated_rows(spark):
    arrived = spark.createDataFrame([("f1",), ("f1",), ("f2",), (None,)], "file string")
    stored = spark.createDataFrame([("f1",), ("f2",), ("f2",), (None,)], "file string")
    batches = spark.createDataFrame([("f1", 0), ("f2", 0), (None, 1)], "file string, batch_id bigint")
    got = streams.delivery_audit(arrived, stored, batches, "file").orderBy(F.col("file").asc_nulls_last()).collect()
    assert [tuple(r) for r in got] == [("f1", 0, 2, 1, 3), ("f2", 0, 1, 2, 3), (None, 1, 1, 1, 1)]
