"""Feature vectors, scale factors and tree-based feature importance."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from flowprofiler.functions.expressions import filled
from flowprofiler.operators.prepare import CleaningPlan
from flowprofiler.operators.sampling import training_draw, training_sample


def assemble_features(df: DataFrame, plan: CleaningPlan, keep: tuple[str, ...] = (), out: str = "features") -> DataFrame:
    """The ``keep`` columns, the label and the kept features packed in schema order.

    The vector is an array<double>; ``array_to_vector`` turns it into an
    MLlib vector where a model needs one.
    """
    return df.select(*[F.col(c) for c in keep], F.col(plan.label).alias(plan.label), plan.filled_array().alias(out))


def fit_scales(spark: SparkSession, plan: CleaningPlan) -> DataFrame:
    """(position, feature, stddev) of each kept feature, from the plan's statistics pass."""
    rows = [(i, n, float(plan.scales.get(n) or 0.0)) for i, n in enumerate(plan.kept)]
    return spark.createDataFrame(rows, "position int, feature string, stddev double")


def scale_features(df: DataFrame, plan: CleaningPlan, keep: tuple[str, ...] = (), out: str = "scaled") -> DataFrame:
    """The ``keep`` columns, the label and the kept features divided by their scale.

    No mean is subtracted, so zero stays zero and signs are kept; a feature
    with a zero scale gives 0.
    """
    return df.select(*[F.col(c) for c in keep], F.col(plan.label).alias(plan.label), plan.scaled_array().alias(out))


def fit_label_tree(
    df: DataFrame,
    features: list[tuple[str, DataType]],
    label: str = "label",
    key: str | None = None,
    fraction: float = 0.1,
    max_depth: int = 10,
    max_bins: int = 32,
    seed: int = 42,
) -> tuple[DecisionTreeClassificationModel | None, list[str]]:
    """A decision tree that predicts the label, and the labels its predictions number.

    The tree (Gini impurity, ``max_bins`` bins) trains on a uniform
    ``fraction`` sample of the rows with a label; missing and non-finite
    values become 0.  There is no tree if the sample has fewer than two labels
    or there are no features.  MLlib persists the binned training set itself.
    """
    sample = training_sample(df.where(F.col(label).isNotNull()), fraction=fraction, seed=seed, key=key)
    # The sample is read by the label indexer, the split finder and the
    # binning pass; persisting it makes that one scan of the flows.
    points = sample.select(F.col(label).alias("label"), feature_vector(features)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        indexed = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="frequencyDesc").fit(points)
        if len(indexed.labels) < 2 or not features:
            return None, list(indexed.labels)
        tree = DecisionTreeClassifier(
            featuresCol="features", labelCol="label_idx", maxDepth=max_depth, maxBins=max_bins,
            impurity="gini", seed=seed,
        ).fit(indexed.transform(points))
        return tree, list(indexed.labels)
    finally:
        points.unpersist()


def feature_vector(features: list[tuple[str, DataType]]) -> Column:
    """The ``features`` column that trees read; missing and non-finite values are 0."""
    return array_to_vector(F.array(*[filled(n, t) for n, t in features])).alias("features")


def feature_importance(df: DataFrame, features: list[tuple[str, DataType]], *args, **options) -> DataFrame:
    """(feature, importance) from one decision tree predicting the label.

    Takes the arguments of :func:`fit_label_tree`.  Importances are the tree's
    impurity-decrease shares and sum to 1, unless the sample has a single
    label (all 0).  Only the importance vector, one value per feature, reaches
    the driver.
    """
    tree, _ = fit_label_tree(df, features, *args, **options)
    values = [0.0] * len(features) if tree is None else [float(v) for v in tree.featureImportances.toArray()]
    return df.sparkSession.createDataFrame([(n, v) for (n, _), v in zip(features, values)], "feature string, importance double")


def predict_labels(df: DataFrame, features: list[tuple[str, DataType]], key: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """(key, trained, label, predicted_label) of every row, unlabelled ones included.

    ``trained`` tells the rows that the tree was fitted to.  With one label in
    the training sample every row gets it; with none there is nothing to
    predict, which is an error unless ``df`` is empty.
    """
    tree, names = fit_label_tree(df, features, key=key, fraction=fraction, seed=seed)
    if not names and not df.isEmpty():
        raise ValueError("no flow in the training sample has a label")
    trained = F.col("label").isNotNull() & (training_draw(seed, key) < F.lit(float(fraction)))
    rows = df.select(key, trained.alias("trained"), "label", feature_vector(features))
    number = F.lit(0)
    if tree is not None:
        rows, number = tree.transform(rows), F.col("prediction").cast("int")
    predicted = F.get(F.array(*map(F.lit, names)), number).cast("string")
    return rows.select(key, "trained", "label", predicted.alias("predicted_label"))


def top_features(importances: DataFrame, n: int = 10) -> DataFrame:
    """(rank, feature, importance) of the ``n`` most important features.

    Ties are broken by feature name; zero importances may be included.  The
    top-k is a bounded TakeOrderedAndProject over the per-feature table.
    """
    top = importances.orderBy(F.desc("importance"), F.asc("feature")).limit(n)
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")
