"""End-to-end profiling runs: automatic and preset.

A run reads the flows once for statistics, once for label counts and
(automatic path) once for the feature-ranking tree, then persists only the
rows of the profiled labels, scaled, and serves every later stage from
that: the k-means passes, assignment, fingerprints, the projection axes
and the per-flow projection.  Everything that reaches the driver has a
size set by the number of features, labels or profiles.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprofiler.functions.names import normalized_names
from flowprofiler.operators import features as feat
from flowprofiler.operators import labels as lab
from flowprofiler.operators import prepare, profiles, projection, recommend, report, sampling, stability
from flowprofiler.operators.prepare import PRESET_FEATURES, CleaningPlan

RESULT_TABLES = (
    "labels",
    "top_features",
    "scales",
    "centroids",
    "fingerprints",
    "projection",
    "recommendations",
    "stability",
    "summary",
)


@dataclass
class ProfilingRun:
    """The result tables of one run, as DataFrames.

    ``scaled`` is the persisted table of profiled flows that several results
    read; call :meth:`release` once the results are written.
    """

    mode: str
    plan: CleaningPlan
    n_records: int
    fingerprint_features: list[str]
    labels: DataFrame
    top_features: DataFrame
    scales: DataFrame
    centroids: DataFrame
    profiles: DataFrame
    fingerprints: DataFrame
    projection: DataFrame
    recommendations: DataFrame
    stability: DataFrame
    summary: DataFrame
    scaled: DataFrame | None = None
    cached: list = field(default_factory=list)
    k: int = 3

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RESULT_TABLES}

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()
        self.cached.clear()


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def prepare_flows(raw: DataFrame, label_col: str = "label") -> DataFrame:
    """Normalize names and make ``label_col`` the string column ``label``.

    Fails when names collide or the label column is missing.
    """
    df = raw.toDF(*normalized_names(raw.columns))
    if label_col not in df.columns:
        raise ValueError(f"the label column is missing: no column named {label_col!r}")
    if label_col != "label":
        df = df.drop("label").withColumnRenamed(label_col, "label")
    return df.withColumn("label", F.col("label").cast("string"))


def profile_flows(
    raw: DataFrame,
    mode: str = "full",
    id_col: str | None = None,
    features: tuple[str, ...] | None = None,
    labels: tuple[str, ...] | None = None,
    ratings: DataFrame | None = None,
    actions: DataFrame | tuple[str, ...] = recommend.ACTIONS,
    label_col: str = "label",
    k: int = 3,
    seed: int = 42,
    n_trials: int = 500,
    sigma: float = 0.2,
    feature_types: tuple[str, ...] = prepare.DEFAULT_FEATURE_TYPES,
    sample_fraction: float = 0.05,
    train_fraction: float = 0.1,
    n_labels: int = 6,
    n_top_features: int = 10,
) -> ProfilingRun:
    """Profile a flow table end to end.

    Automatic path (``features`` and ``labels`` None): rank features with a
    decision tree on a ``train_fraction`` sample, pick up to ``n_labels``
    frequent non-benign labels.  Preset path: the given features (those
    present) and labels.  ``mode='demo'`` first keeps a ``sample_fraction``
    of every label.  Each profiled label with at least ``k`` rows is split
    into at most ``k`` profiles over all kept features, scaled by their
    sample stddev over all rows.  Attack profiles get recommendations among
    ``actions`` from ``ratings`` (profile_key, action, and rating or
    effectiveness; keys match in any case and padding) or else from rule priors; every
    profile gets a stability score.  Fails if flows can be profiled but none of
    the features to describe them by survived cleaning.
    """
    spark = raw.sparkSession
    df = prepare_flows(raw, label_col)
    if mode == "demo":
        df = sampling.stratified_sample(df, "label", sample_fraction, seed, key=id_col)
    elif mode != "full":
        raise ValueError("mode must be 'full' or 'demo'")

    exclude = (id_col,) if id_col else ()
    plan = prepare.fit_cleaning(df, "label", feature_types, exclude)
    n_records = plan.n_rows
    cached: list = []

    # Features that describe profiles, and labels to profile.
    if labels is None:
        importances = feat.feature_importance(
            df, list(plan.candidates), "label", key=id_col, fraction=train_fraction, seed=seed
        )
        top = feat.top_features(importances, n_top_features).cache()
        cached.append(top)
        top_names = [r["feature"] for r in top.orderBy("rank").collect()]
        counts = lab.label_counts(df)
        chosen = lab.top_attack_labels(counts, n=n_labels).collect()
        label_rows = [(r["label"], int(r["n_rows"])) for r in chosen]
    else:
        wanted = list(features if features is not None else PRESET_FEATURES)
        top_names = [f for f in wanted if f in plan.types()]
        top = spark.createDataFrame(
            [(i + 1, f, None) for i, f in enumerate(top_names)], "rank int, feature string, importance double"
        )
        counts = lab.label_counts(prepare.filter_labels(df, list(labels)))
        found = {r["label"]: int(r["n_rows"]) for r in counts.collect()}
        label_rows = [(lb, found[lb]) for lb in labels if lb in found]
    profiled = [(lb, n) for lb, n in label_rows if n >= k]
    profiled_names = [lb for lb, _ in profiled]
    fp_features = [f for f in top_names if f in plan.kept]
    labels_df = spark.createDataFrame(profiled, "label string, n_rows bigint")
    scales = feat.fit_scales(spark, plan)
    summary = report.run_summary(top, n_records, mode)

    keep = tuple(c for c in exclude)
    scaled = (
        prepare.filter_labels(df, profiled_names)
        .select(
            "label",
            *[F.col(c) for c in keep],
            plan.scaled_array().alias("scaled"),
            *[c.alias(f"_fp_{i}") for i, c in enumerate(plan.filled_columns(fp_features))],
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cached.append(scaled)

    dim = len(plan.kept)
    fp_cols = [F.avg(f"_fp_{i}").alias(f) for i, f in enumerate(fp_features)]
    if profiled_names and dim and not fp_features:
        raise ValueError(f"none of the features that describe profiles survived cleaning: {', '.join(top_names) or 'none was given'}")
    if not profiled_names or dim == 0:
        return _empty_run(spark, mode, plan, n_records, fp_features, labels_df, top, scales, summary, cached)

    model = profiles.fit_profiles(scaled, "label", "scaled", k=k, seed=seed, dim=dim)
    centroids = model.centroids(spark, plan.kept, k).cache()
    cached.append(centroids)

    # One narrow scoring pass gives every profiled flow its profile and
    # projection; fingerprints and the stored projection both read it.
    loadings = projection.fit_projection(scaled, list(plan.kept))
    axes = projection.axes_by_group(loadings, list(plan.kept))
    fp_names = [f"_fp_{i}" for i in range(len(fp_features))]
    scored = profiles.score_profiles(
        scaled, model.select(k), axes, keep=tuple(keep) + tuple(fp_names), dim=dim
    ).persist(StorageLevel.MEMORY_AND_DISK)
    cached.append(scored)
    fingerprints = scored.groupBy("label", "profile_id").agg(F.count(F.lit(1)).alias("n_rows"), *fp_cols)
    projected = scored.select("label", *[F.col(c) for c in keep], "profile_id", "pc1", "pc2")

    attack = recommend.attack_profiles(centroids.select("label", "profile_id"))
    pairs = recommend.candidate_actions(attack, actions if isinstance(actions, DataFrame) else list(actions))
    if ratings is None:
        rated = recommend.score_by_rules(pairs).select("profile_key", "action", "rating")
    else:
        value = "rating" if "rating" in ratings.columns else "effectiveness"
        rated = ratings.select(recommend.folded_key(F.col("profile_key")).alias("profile_key"), "action", F.col(value).cast("double").alias("rating"))
        pairs = pairs.select(recommend.folded_key(F.col("profile_key")).alias("profile_key"), "action").distinct()
    recommender = recommend.fit_recommender(rated)
    if recommender is None:
        recs = _empty(spark, "profile_key string, rank int, action string, score double")
    else:
        recs = recommend.recommend_actions(recommender, pairs)
        if ratings is not None:
            spelled = attack.select(recommend.folded_key(F.col("profile_key")).alias("_key"), F.col("profile_key").alias("_spelled"))
            recs = recs.join(spelled, recs["profile_key"] == spelled["_key"]).select(F.col("_spelled").alias("profile_key"), "rank", "action", "score")

    stab = stability.profile_stability(
        centroids.select("label", "profile_id", "centroid"), n_trials=n_trials, sigma=sigma, seed=seed
    )
    return ProfilingRun(
        mode=mode,
        plan=plan,
        n_records=n_records,
        fingerprint_features=fp_features,
        labels=labels_df,
        top_features=top,
        scales=scales,
        centroids=centroids,
        profiles=model.summary(spark, k),
        fingerprints=fingerprints,
        projection=projected,
        recommendations=recs,
        stability=stab,
        summary=summary,
        scaled=scaled,
        cached=cached,
        k=k,
    )


def _empty_run(spark, mode, plan, n_records, fp_features, labels_df, top, scales, summary, cached) -> ProfilingRun:
    fp_ddl = "".join(f", `{f}` double" for f in fp_features)
    return ProfilingRun(
        mode=mode,
        plan=plan,
        n_records=n_records,
        fingerprint_features=fp_features,
        labels=labels_df,
        top_features=top,
        scales=scales,
        centroids=_empty(spark, "label string, profile_id int, features array<string>, centroid array<double>"),
        profiles=_empty(spark, "label string, profile_id int, n_rows bigint, within_ss double"),
        fingerprints=_empty(spark, f"label string, profile_id int, n_rows bigint{fp_ddl}"),
        projection=_empty(spark, "label string, profile_id int, pc1 double, pc2 double"),
        recommendations=_empty(spark, "profile_key string, rank int, action string, score double"),
        stability=_empty(
            spark, "label string, profile_id int, n_trials bigint, n_stable bigint, stability_pct double"
        ),
        summary=summary,
        cached=cached,
    )


def write_results(run: ProfilingRun, path: str, format: str = "parquet", compact: bool = True) -> DataFrame:
    """Store every result table under ``path/<table>``, replacing earlier output.

    The per-flow projection is partitioned by label; the other tables are
    small.  Each table is written with overwrite semantics, so a rerun after
    a stop replaces partial output instead of appending to it.  ``format``
    is any file format Spark writes (parquet, orc, json); array columns
    need a format that holds them.  ``compact`` rebalances the projection
    by label before writing (one shuffle; adaptive execution splits a hot
    label) for fewer, evenly sized files.  Returns (table_name, n_rows) read
    back from the stored tables.
    """
    spark = run.labels.sparkSession
    for name, df in run.tables().items():
        if name == "projection":
            out = df.hint("rebalance", "label") if compact else df
            out.write.mode("overwrite").partitionBy("label").format(format).save(f"{path}/{name}")
        else:
            # Small tables (one row per feature, label, profile or pair): one file each.
            df.repartition(1).write.mode("overwrite").format(format).save(f"{path}/{name}")
    counts = [
        (name, int(spark.read.format(format).load(f"{path}/{name}").count())) for name in RESULT_TABLES
    ]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def report_tables(run: ProfilingRun) -> dict[str, DataFrame]:
    """The report's data: summary, recommendation table, stability table, fingerprint matrices."""
    return {
        "summary": run.summary,
        "recommendation_table": report.recommendation_table(run.recommendations),
        "stability_table": report.stability_table(run.stability),
        "fingerprint_matrix": report.fingerprint_matrix(run.fingerprints, run.fingerprint_features, run.k),
    }
