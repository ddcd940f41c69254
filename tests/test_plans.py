"""Physical plans: filters reach the scan, unused columns are pruned, groupings pre-aggregate."""

from __future__ import annotations

from flowprofiler.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned_columns(df, table: str) -> set[str]:
    """Column names that the physical plan's scans of ``table`` read."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    names: set[str] = set()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "FileSourceScanExec" and table in leaf.relation().location().rootPaths().mkString():
            names |= set(leaf.requiredSchema().fieldNames())
    return names


def test_label_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(jobs.filter_labels(spark, small_dir))
    assert "PushedFilters: [In(label" in plan or "PushedFilters: [IsNotNull(label), In(label" in plan


def test_label_counts_read_only_the_label_and_pre_aggregate(spark, small_dir):
    plan = _plan(jobs.label_counts(spark, small_dir))
    assert "ReadSchema: struct<label:string>" in plan
    assert "partial_count" in plan


def test_catalogue_scoring_reads_only_catalogue_features(spark, small_dir):
    columns = _scanned_columns(jobs.assign_profiles(spark, small_dir), "flow_records")
    used = {r["feature"] for r in jobs.latest_signatures(spark, small_dir).selectExpr("explode(features) AS feature").collect()}
    assert {"label", "flow_uid"} < columns <= used | {"label", "flow_uid"}
    assert "src_port" not in columns


def test_no_cartesian_products(spark, small_dir):
    for job in (jobs.profile_stability, jobs.centroid_separation, jobs.signature_version_drift):
        plan = _plan(job(spark, small_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
