"""Named jobs over a folder of flow tables.

Each job takes a Spark session and the folder holding the Parquet tables
(``flow_records``, ``legacy_flows``, ``mitigation_ratings``,
``mitigation_actions``, ``signature_centroids``) and returns a DataFrame.
Jobs that store results write below the session's shared checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprofiler.functions.expressions import filled, hashed_uniform
from flowprofiler.operators import activity, captures, outliers
from flowprofiler.operators import features as feat
from flowprofiler.operators import labels as lab
from flowprofiler.operators import prepare, profiles, projection, ratings, recommend, report, sampling
from flowprofiler.operators import signatures as sig
from flowprofiler.operators import stability
from flowprofiler.plans import pipeline
from flowprofiler.sources import readers, writers
from flowprofiler.sources.storage import output_folder, stored

FLOWS = "flow_records"
LEGACY = "legacy_flows"
RATINGS = "mitigation_ratings"
ACTIONS = "mitigation_actions"
SIGNATURES = "signature_centroids"

# Labels kept by the label-filter job.
FILTER_LABELS = ("Benign", "Portscan", "DDoS-LOIC-HTTP")
# Features described by signature fingerprints.
FINGERPRINT_FEATURES = ("flow_duration", "total_fwd_packets", "flow_bytes_s")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return readers.read_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet")


def flows(spark: SparkSession, folder: str, name: str = FLOWS) -> DataFrame:
    """A flow table with normalized names and a checked label column."""
    return pipeline.prepare_flows(table(spark, folder, name))


# --- counts, labels and samples -------------------------------------------------


def record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and rows left after cleaning (cleaning never drops a row)."""
    df = flows(spark, folder)
    plan = prepare.fit_cleaning(df, exclude=("flow_uid",))
    cleaned = prepare.clean_flows(df, plan)
    return cleaned.agg(F.count(F.lit(1)).alias("n_processed")).select(
        F.lit(plan.n_rows).cast("bigint").alias("n_input"), "n_processed"
    )


def label_fractions(spark: SparkSession, folder: str) -> DataFrame:
    return lab.label_fractions(flows(spark, folder), 0.05)


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return lab.label_counts(flows(spark, folder))


def eligible_labels(spark: SparkSession, folder: str) -> DataFrame:
    return lab.eligible_labels(lab.label_counts(flows(spark, folder)), 3)


def top_attack_labels(spark: SparkSession, folder: str) -> DataFrame:
    return lab.top_attack_labels(lab.label_counts(flows(spark, folder)))


def label_spelling_audit(spark: SparkSession, folder: str) -> DataFrame:
    return lab.label_spelling_audit(lab.label_counts(flows(spark, folder)))


def class_label_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return lab.class_label_consistency(flows(spark, folder))


def index_strings(spark: SparkSession, folder: str) -> DataFrame:
    return lab.index_strings(flows(spark, folder), "label")


def decode_indexes(spark: SparkSession, folder: str) -> DataFrame:
    df = flows(spark, folder)
    dictionary = lab.index_strings(df, "label")
    encoded = lab.encode_indexes(df.select("flow_uid", "label"), dictionary)
    return lab.decode_indexes(encoded, dictionary).select("flow_uid", "label_idx", "label_decoded")


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.stratified_sample(flows(spark, folder), "label", 0.05, 42, key="flow_uid").select(
        "flow_uid", "label"
    )


def training_sample(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.training_sample(flows(spark, folder), 0.1, 42, key="flow_uid").select("flow_uid", "label")


def filter_labels(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.filter_labels(flows(spark, folder), list(FILTER_LABELS)).select("flow_uid", "label")


# --- schemas and cleaning ------------------------------------------------------------


def read_parquet_flows(spark: SparkSession, folder: str) -> DataFrame:
    return readers.schema_report(table(spark, folder, FLOWS))


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.column_mapping(table(spark, folder, FLOWS), FLOWS).unionByName(
        prepare.column_mapping(table(spark, folder, LEGACY), LEGACY)
    )


def require_label(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.label_column_report(table(spark, folder, FLOWS), FLOWS).unionByName(
        prepare.label_column_report(table(spark, folder, LEGACY), LEGACY)
    )


def select_numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.feature_schema_report(table(spark, folder, FLOWS), FLOWS).unionByName(
        prepare.feature_schema_report(table(spark, folder, LEGACY), LEGACY)
    )


def _statistics(spark: SparkSession, folder: str, faults: bool) -> DataFrame:
    df = flows(spark, folder)
    return prepare.feature_statistics(df, prepare.numeric_features(df), faults=faults)


def feature_stddev(spark: SparkSession, folder: str) -> DataFrame:
    return _statistics(spark, folder, False).select("column_name", "n_values", "stddev_pop", "stddev_samp")


def drop_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    stats = _statistics(spark, folder, False)
    return stats.select(
        "column_name",
        "stddev_pop",
        (F.col("stddev_pop").isNull() | (F.col("stddev_pop") == 0)).alias("dropped"),
    )


def feature_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    stats = _statistics(spark, folder, True)
    return stats.select(
        "column_name",
        "n_null",
        "n_nan",
        "n_pos_inf",
        "n_neg_inf",
        (F.col("stddev_pop").isNull() | (F.col("stddev_pop") == 0)).alias("constant"),
    )


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    stats = _statistics(spark, folder, False)
    return stats.where(F.col("stddev_pop") > 0).select("column_name", "n_rows", "n_filled", "sum_after")


def preset_selection(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.preset_selection(flows(spark, folder, LEGACY), keep=("record_no",))


# --- features ----------------------------------------------------------------------


def _cleaning(spark: SparkSession, folder: str):
    df = flows(spark, folder)
    return df, prepare.fit_cleaning(df, exclude=("flow_uid",))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    df, plan = _cleaning(spark, folder)
    return feat.assemble_features(df, plan, keep=("flow_uid",))


def fit_scales(spark: SparkSession, folder: str) -> DataFrame:
    _, plan = _cleaning(spark, folder)
    return feat.fit_scales(spark, plan)


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    df, plan = _cleaning(spark, folder)
    return feat.scale_features(df, plan, keep=("flow_uid",))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    df = flows(spark, folder)
    return feat.feature_importance(df, prepare.numeric_features(df, exclude=("flow_uid",)), key="flow_uid")


def classify_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flows per (trained, label, predicted_label), to see which labels the features confuse.

    Every flow's own prediction, unlabelled flows included, is stored under the
    job's output folder.
    """
    df = flows(spark, folder)
    out = output_folder(spark, "classify_flows", folder)
    writers.write_table(feat.predict_labels(df, prepare.numeric_features(df, exclude=("flow_uid",)), key="flow_uid"), out)
    return spark.read.parquet(out).groupBy("trained", "label", "predicted_label").agg(F.count("*").alias("n_rows"))


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.top_features(feature_importance(spark, folder), 10)


# --- profiles fitted on the flows ----------------------------------------------------


def _profiled_points(spark: SparkSession, folder: str, originals: bool = False):
    """Persisted scaled flows of the profiled labels; with ``originals``, their cleaned ``features`` too."""
    df, plan = _cleaning(spark, folder)
    chosen = [r["label"] for r in lab.top_attack_labels(lab.label_counts(df)).collect() if r["n_rows"] >= 3]
    columns = ["flow_uid", plan.label, plan.scaled_array().alias("scaled")] + originals * [plan.filled_array().alias("features")]
    return prepare.filter_labels(df, chosen).select(*columns).persist(StorageLevel.MEMORY_AND_DISK), plan


def fit_profiles(spark: SparkSession, folder: str) -> DataFrame:
    points, plan = _profiled_points(spark, folder)
    model = profiles.fit_profiles(points, k=3, seed=42, dim=len(plan.kept), row_id="flow_uid")
    points.unpersist()
    return model.summary(spark, 3)


def profile_centroids(spark: SparkSession, folder: str) -> DataFrame:
    points, plan = _profiled_points(spark, folder)
    model = profiles.fit_profiles(points, k=3, seed=42, dim=len(plan.kept), row_id="flow_uid")
    points.unpersist()
    return model.centroids(spark, plan.kept, 3)


def catalogue_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile fitted on the flows against the nearest published profile of its label.

    Small distances say the published signatures still describe current
    traffic; large ones flag a label whose behaviour has moved.
    """
    points, plan = _profiled_points(spark, folder)
    model = profiles.fit_profiles(points, k=3, seed=42, dim=len(plan.kept), row_id="flow_uid")
    points.unpersist()
    fitted = model.centroids(spark, plan.kept, 3)
    published = sig.signature_centroids(table(spark, folder, SIGNATURES))
    return sig.match_catalogue(fitted, published)


def profile_refit_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of the profiles fitted on two random halves of each profiled label."""
    df, plan = _cleaning(spark, folder)
    chosen = [r["label"] for r in lab.top_attack_labels(lab.label_counts(df)).collect() if r["n_rows"] >= 3]
    points = feat.scale_features(prepare.filter_labels(df, chosen), plan, keep=("flow_uid",))
    half = F.when(hashed_uniform(42, "half", F.col("flow_uid")) < 0.5, "A").otherwise("B")
    points = points.withColumn("half", half).drop("flow_uid").persist(StorageLevel.MEMORY_AND_DISK)
    agreement = profiles.refit_agreement(points, "half", dim=len(plan.kept))
    out = output_folder(spark, "profile_refit_stability", folder)
    writers.write_table(agreement, out, small=True)
    points.unpersist()
    return spark.read.parquet(out)


def profile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flows far from the centre of their own profile, and the feature that sets each apart: leads to new variants."""
    points, plan = _profiled_points(spark, folder, originals=True)
    model = profiles.fit_profiles(points, k=3, seed=42, dim=len(plan.kept), row_id="flow_uid")
    scored = profiles.assign_profiles(points, model.select(3))
    found = stored(outliers.profile_outliers(scored, model.centroids(spark, plan.kept, 3), plan.kept))
    points.unpersist()
    return found


def publish_signatures(spark: SparkSession, folder: str, version: str = "v2026.04") -> DataFrame:
    """The centroid catalogue with profiles fitted on the current flows as a new version.

    The catalogue is stored as a snapshot under the job's output folder.
    """
    published = sig.add_version(table(spark, folder, SIGNATURES), profile_centroids(spark, folder), version)
    return writers.publish_snapshot(published, output_folder(spark, "publish_signatures", folder))


def choose_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    points, plan = _profiled_points(spark, folder)
    ks = list(range(2, 9))
    model = profiles.fit_profiles(points, k=ks, seed=42, dim=len(plan.kept), row_id="flow_uid")
    spread = profiles.group_spread(points)
    points.unpersist()
    rows = []
    for (g, k), centres in sorted(model.centres.items()):
        sizes = [model.sizes.get((g, k, j), 0) for j in range(len(centres))]
        cost = sum(model.errors.get((g, k, j), 0.0) for j in range(len(centres)))
        total = spread[g][1]
        rows.append((g, int(k), int(sum(1 for n in sizes if n > 0)), float(cost), float(total)))
    return spark.createDataFrame(rows, "label string, k int, n_clusters int, cost double, total_ss double")


# --- profiles from the published catalogue ------------------------------------------------


def latest_signatures(spark: SparkSession, folder: str) -> DataFrame:
    return sig.latest_signatures(table(spark, folder, SIGNATURES))


def signature_version_drift(spark: SparkSession, folder: str, older: str = "v2026.02", newer: str = "v2026.03") -> DataFrame:
    return sig.signature_version_drift(table(spark, folder, SIGNATURES), older, newer)


def _catalogue_scoring(spark: SparkSession, folder: str, restrict: bool = True):
    """Flows, a cleaning plan, the catalogue's profiles by label and scaled flows.

    With ``restrict`` only the features some catalogue profile uses are
    read and cleaned, so the Parquet scans prune every other column.
    """
    df = flows(spark, folder)
    centroids = sig.signature_centroids(table(spark, folder, SIGNATURES))
    wanted = set(sig.catalogue_features(centroids, df.columns))
    others = tuple(n for n, _ in prepare.numeric_features(df) if restrict and n not in wanted)
    plan = prepare.fit_cleaning(df, exclude=("flow_uid",) + others)
    catalogue = sig.profiles_by_label(centroids, plan.kept)
    scaled = feat.scale_features(df, plan, keep=("flow_uid",))
    return df, plan, catalogue, scaled


def assign_profiles(spark: SparkSession, folder: str) -> DataFrame:
    _, _, catalogue, scaled = _catalogue_scoring(spark, folder)
    return sig.score_against_catalogue(scaled, catalogue).select(
        "flow_uid", "label", "profile_id", "distance"
    )


def host_mitigation_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Per attacked host, the published attack profiles that hit it, how much and when, and what to do."""
    df, plan, catalogue, _ = _catalogue_scoring(spark, folder)
    attacks = catalogue.where(~F.lower("label").contains("benign"))
    scaled = feat.scale_features(df, plan, keep=("flow_uid", "dst_ip", "src_ip", "timestamp"))
    return recommend.host_worklist(sig.score_against_catalogue(scaled, attacks), top_rated_actions(spark, folder)).select(
        "dst_ip", "label", "profile_id", "n_flows", "n_sources", "first_seen", "last_seen", "actions"
    )


def profile_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    df, plan, catalogue, _ = _catalogue_scoring(spark, folder)
    types = dict(prepare.numeric_features(df))
    points = df.select(
        "label",
        plan.scaled_array().alias("scaled"),
        *[filled(f, types[f]).alias(f) for f in FINGERPRINT_FEATURES if f in types],
    )
    assigned = sig.score_against_catalogue(points, catalogue)
    return assigned.groupBy("label", "profile_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(f).alias(f) for f in FINGERPRINT_FEATURES if f in types]
    )


def _signature_labels(spark: SparkSession, folder: str, df: DataFrame) -> list[str]:
    names = {r["label"] for r in sig.current_versions(table(spark, folder, SIGNATURES)).collect()}
    present = {r["label"] for r in prepare.filter_labels(df, sorted(names)).select("label").distinct().collect()}
    return sorted(present)


def fit_projection(spark: SparkSession, folder: str) -> DataFrame:
    df, plan = _cleaning(spark, folder)
    chosen = _signature_labels(spark, folder, df)
    points = feat.scale_features(prepare.filter_labels(df, chosen), plan)
    return projection.fit_projection(points, list(plan.kept))


def project_flows(spark: SparkSession, folder: str) -> DataFrame:
    # The axes span every kept feature, so nothing is pruned here.
    df, plan, catalogue, scaled = _catalogue_scoring(spark, folder, restrict=False)
    points = prepare.filter_labels(scaled, sorted(r["label"] for r in catalogue.select("label").collect()))
    loadings = projection.fit_projection(points, list(plan.kept))
    axes = projection.axes_by_group(loadings, list(plan.kept))
    return projection.project_flows(sig.score_against_catalogue(points, catalogue), axes).select(
        "flow_uid", "label", "profile_id", "pc1", "pc2"
    )


def _catalogue_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return sig.signature_centroids(table(spark, folder, SIGNATURES)).select("label", "profile_id", "centroid")


def perturb_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return stability.perturb_centroids(_catalogue_centroids(spark, folder), 500, 0.2, 42)


def profile_stability(spark: SparkSession, folder: str) -> DataFrame:
    return stability.profile_stability(_catalogue_centroids(spark, folder), 500, 0.2, 42)


def centroid_separation(spark: SparkSession, folder: str) -> DataFrame:
    return stability.centroid_separation(_catalogue_centroids(spark, folder), 0.2)


def stability_table(spark: SparkSession, folder: str) -> DataFrame:
    return report.stability_table(profile_stability(spark, folder))


def fingerprint_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return report.fingerprint_matrix(profile_fingerprints(spark, folder), list(FINGERPRINT_FEATURES))


# --- recommendations -------------------------------------------------------------------


def _attack(spark: SparkSession, folder: str) -> DataFrame:
    current = sig.latest_signatures(table(spark, folder, SIGNATURES)).select("label", "profile_id")
    return recommend.attack_profiles(current)


def attack_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _attack(spark, folder)


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.candidate_actions(_attack(spark, folder), table(spark, folder, ACTIONS))


def candidate_actions(spark: SparkSession, folder: str) -> DataFrame:
    return _candidates(spark, folder).select("profile_key", "action")


def score_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.score_by_rules(_candidates(spark, folder)).select(
        "profile_key", "action", "rule", "band_low", "band_high", "rating"
    )


def _rule_recommender(spark: SparkSession, folder: str):
    scored = stored(score_by_rules(spark, folder))
    return scored, recommend.fit_recommender(scored.select("profile_key", "action", "rating"))


def fit_recommender(spark: SparkSession, folder: str) -> DataFrame:
    scored, model = _rule_recommender(spark, folder)
    if model is None:
        return spark.createDataFrame([], "profile_key string, action string, prediction double")
    return model.score(scored.select("profile_key", "action")).select(
        "profile_key", "action", F.col("prediction").cast("double").alias("prediction")
    )


def recommend_actions(spark: SparkSession, folder: str) -> DataFrame:
    scored, model = _rule_recommender(spark, folder)
    if model is None:
        return spark.createDataFrame([], "profile_key string, rank int, action string, score double")
    return recommend.recommend_actions(model, scored)


def recommendation_agreement(spark: SparkSession, folder: str) -> DataFrame:
    scored, model = _rule_recommender(spark, folder)
    if model is None:
        recs = spark.createDataFrame([], "profile_key string, rank int, action string, score double")
    else:
        recs = recommend.recommend_actions(model, scored)
    return recommend.recommendation_agreement(recs, scored)


def _clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.clean_ratings(table(spark, folder, RATINGS), table(spark, folder, ACTIONS))


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_ratings(spark, folder)


def rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.rating_matrix(_clean_ratings(spark, folder))


def top_rated_actions(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.top_rated_actions(_clean_ratings(spark, folder))


def recommendation_table(spark: SparkSession, folder: str) -> DataFrame:
    return report.recommendation_table(top_rated_actions(spark, folder))


def ratings_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.ratings_quality_report(table(spark, folder, RATINGS), table(spark, folder, ACTIONS))


def recommend_from_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 actions per attack profile from a factor model of analysts' ratings.

    The table is also stored under the job's output folder.
    """
    clean = ratings.drop_benign(_clean_ratings(spark, folder)).cache()
    model = recommend.fit_recommender(
        clean.select("profile_key", "action", F.col("effectiveness").alias("rating"))
    )
    if model is None:
        return spark.createDataFrame([], "profile_key string, rank int, action string, score double")
    pairs = recommend.candidate_actions(clean.select("profile_key").distinct(), table(spark, folder, ACTIONS))
    recs = recommend.recommend_actions(model, pairs)
    out = output_folder(spark, "recommend_from_ratings", folder)
    writers.write_table(recs, out, small=True)
    clean.unpersist()
    return spark.read.parquet(out)


def recommender_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the factor model on the newest UTC day's ratings, beside that of each action's mean."""
    actions = table(spark, folder, ACTIONS)
    clean = ratings.drop_benign(ratings.clean_ratings(table(spark, folder, RATINGS), actions, keep=("rated_at",)))
    day = F.floor(F.unix_seconds("rated_at") / 86400)
    clean = clean.select("profile_key", "action", F.col("effectiveness").alias("rating"), day.alias("day")).cache()
    last = F.lit(clean.agg(F.max("day")).first()[0])
    report = recommend.backtest(clean.where(F.col("day") < last).drop("day"), clean.where(F.col("day") == last).drop("day"), actions)
    out = output_folder(spark, "recommender_backtest", folder)
    writers.write_table(report, out, small=True)
    clean.unpersist()
    return spark.read.parquet(out)


# --- end-to-end runs ---------------------------------------------------------------------


def _run_and_store(spark: SparkSession, folder: str, name: str, **kwargs) -> tuple[pipeline.ProfilingRun, str, DataFrame]:
    run = pipeline.profile_flows(table(spark, folder, kwargs.pop("table_name", FLOWS)), **kwargs)
    out = output_folder(spark, name, folder)
    stored = pipeline.write_results(run, out)
    run.release()
    return run, out, stored


def profile_flows_full(spark: SparkSession, folder: str) -> DataFrame:
    _, out, _ = _run_and_store(spark, folder, "profile_flows_full", mode="full", id_col="flow_uid")
    return spark.read.parquet(f"{out}/fingerprints").select("label", "profile_id", "n_rows")


def profile_flows_full_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The full run's profiles by the means of its most important features, in original units."""
    run, out, _ = _run_and_store(spark, folder, "profile_flows_full_fingerprints", mode="full", id_col="flow_uid")
    names = run.fingerprint_features
    return spark.read.parquet(f"{out}/fingerprints").select(
        "label", "profile_id", "n_rows", F.array(*map(F.lit, names)).cast("array<string>").alias("features"),
        F.array(*[F.col(f"`{f}`") for f in names]).cast("array<double>").alias("means"),
    )


def profile_flows_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The full run with recommendations from analysts' ratings instead of rule priors."""
    rated = ratings.drop_benign(_clean_ratings(spark, folder))
    _, out, _ = _run_and_store(
        spark, folder, "profile_flows_with_ratings", mode="full", id_col="flow_uid", ratings=rated, actions=table(spark, folder, ACTIONS)
    )
    fitted = recommend.attack_profiles(spark.read.parquet(f"{out}/centroids"))
    return spark.read.parquet(f"{out}/recommendations").join(fitted, "profile_key").select(
        "profile_key", "rank", "label", "profile_id", "action", "score"
    )


def profile_flows_demo(spark: SparkSession, folder: str) -> DataFrame:
    _, out, _ = _run_and_store(spark, folder, "profile_flows_demo", mode="demo", id_col="flow_uid")
    return spark.read.parquet(f"{out}/fingerprints").select("label", "profile_id", "n_rows")


def profile_flows_preset(spark: SparkSession, folder: str) -> DataFrame:
    _, out, _ = _run_and_store(
        spark, folder, "profile_flows_preset", table_name=LEGACY, mode="full", id_col="record_no",
        features=prepare.PRESET_FEATURES, labels=prepare.PRESET_LABELS,
    )
    return spark.read.parquet(f"{out}/fingerprints").select(
        "label", "profile_id", "n_rows", *prepare.PRESET_FEATURES
    )


def profile_flows_by_family(spark: SparkSession, folder: str) -> DataFrame:
    _, out, _ = _run_and_store(
        spark, folder, "profile_flows_by_family", mode="full", id_col="flow_uid", label_col="classlabel"
    )
    return spark.read.parquet(f"{out}/fingerprints").select(
        F.col("label").alias("family"), "profile_id", "n_rows"
    )


def write_profile_results(spark: SparkSession, folder: str) -> DataFrame:
    _, _, stored = _run_and_store(spark, folder, "write_profile_results", mode="full", id_col="flow_uid")
    return stored


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    df, plan = _cleaning(spark, folder)
    ranked = feat.top_features(
        feat.feature_importance(df, prepare.numeric_features(df, exclude=("flow_uid",)), key="flow_uid"), 10
    )
    return report.run_summary(ranked, plan.n_rows, "full")


def threat_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every report table of a full run, flattened to (section, label, cells).

    Sections: summary, recommendation_table, stability_table and
    fingerprint_matrix; ``cells`` holds the row's display values in column
    order.
    """
    run = pipeline.profile_flows(table(spark, folder, FLOWS), mode="full", id_col="flow_uid")
    parts = []
    for section, df in pipeline.report_tables(run).items():
        label = F.col("label") if "label" in df.columns else F.lit(None).cast("string")
        cells = F.array(*[F.col(c).cast("string") for c in df.columns if c != "label"])
        parts.append(df.select(F.lit(section).alias("section"), label.alias("label"), cells.alias("cells")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    folder_out = output_folder(spark, "threat_report_tables", folder)
    writers.write_table(out, folder_out, small=True)
    run.release()
    return spark.read.parquet(folder_out)


def family_vs_label_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Profile stability and compactness per fine label and per coarse family.

    Both granularities share one cleaning and scaling of the flows.  For
    each, the six most frequent non-benign groups with at least three rows
    are split into three profiles; each group reports its profile count,
    mean and minimum stability and the within-profile sum of squares per
    row, so the two granularities can be compared.
    """
    df, plan = _cleaning(spark, folder)
    chosen = {}
    for column in ("label", "classlabel"):
        counts = lab.label_counts(df.select(F.col(column).alias("label")))
        chosen[column] = [r["label"] for r in lab.top_attack_labels(counts).collect() if r["n_rows"] >= 3]
    wanted = F.col("label").isin(chosen["label"]) | F.col("classlabel").isin(chosen["classlabel"])
    points = feat.scale_features(df.where(wanted), plan, keep=("classlabel",)).persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    for granularity, column in (("label", "label"), ("family", "classlabel")):
        subset = prepare.filter_labels(points, chosen[column], label=column)
        model = profiles.fit_profiles(subset, group_col=column, k=3, seed=42, dim=len(plan.kept))
        centroids = model.centroids(spark, plan.kept, 3).withColumnRenamed(column, "label")
        fitted = model.summary(spark, 3).withColumnRenamed(column, "label")
        scores = stability.profile_stability(centroids.select("label", "profile_id", "centroid"))
        parts.append(
            scores.join(fitted, ["label", "profile_id"])
            .groupBy("label")
            .agg(
                F.count(F.lit(1)).alias("n_profiles"),
                F.avg("stability_pct").alias("mean_stability_pct"),
                F.min("stability_pct").alias("min_stability_pct"),
                (F.sum("within_ss") / F.sum("n_rows")).alias("within_ss_per_row"),
            )
            .select(F.lit(granularity).alias("granularity"), F.col("label").alias("group"), "n_profiles",
                    "mean_stability_pct", "min_stability_pct", "within_ss_per_row")
        )
    points.unpersist()
    return parts[0].unionByName(parts[1])


# --- ingestion -----------------------------------------------------------------------------


def ingest_flow_parquet(spark: SparkSession, folder: str) -> DataFrame:
    out = output_folder(spark, "ingest_flow_parquet", folder)
    return writers.ingest_flows(spark, f"{folder.rstrip('/')}/{FLOWS}.parquet", out, format="parquet")


# --- several captures, and activity over time --------------------------------------------------


def _merged_captures(spark: SparkSession, folder: str, job: str) -> DataFrame:
    merged, unreadable = captures.merge_captures(flows(spark, folder), flows(spark, folder, LEGACY))
    out = output_folder(spark, job, folder)
    writers.write_table(unreadable, f"{out}/unreadable")
    writers.write_table(merged, f"{out}/flows")
    return spark.read.parquet(f"{out}/flows")


def merge_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Both flow exports as one collection, for a profiling run over all captures.

    Stored under the job's output folder, beside the rows whose timestamp cannot be read.
    """
    return _merged_captures(spark, folder, "merge_captures")


def cross_capture_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Whether an attack detector trained on one capture also works on the other."""
    return captures.cross_capture_detection(_merged_captures(spark, folder, "cross_capture_detection"))


def attack_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """The incident timeline: when each attack on each host began and ended, its sources and traffic."""
    return activity.attack_episodes(flows(spark, folder))


def add_host_context(spark: SparkSession, folder: str) -> DataFrame:
    """What the source and target of every flow did in the minute before it.

    The flows with these columns added are stored under the job's output folder.
    """
    df = flows(spark, folder)
    context = activity.host_context(df)
    once = captures.distinct_flows(df, "flow_uid", [c for c in df.columns if c != "flow_uid"])
    out = output_folder(spark, "add_host_context", folder)
    writers.write_table(once.join(context, "flow_uid"), out)
    return spark.read.parquet(out).select(*context.columns)
