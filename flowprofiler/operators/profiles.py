"""Behaviour profiles: k-means fitted for every label at once.

Fitting one MLlib model per label would scan the flows again for every
label and every iteration.  Here every model -- one per label, or one per
(label, k) in a sweep -- shares each pass over the points:

* inside each task a NumPy kernel (``mapInPandas``) assigns the task's rows
  to the nearest centre of each model of their label and emits one partial
  row per (model, centre): count, squared error and coordinate sums;
* Spark then reduces the partial rows per (model, centre) with a shuffle of
  a few rows per task (``Summarizer.sum`` adds the vectors).

A label holding most of the rows costs no more than its share of one scan
and no group is ever gathered in one task.

Two passes draw a weighted sample of bounded size for every label.  The sample
is clustered on the driver, for every k of a sweep, and its best fit is the
start of the passes over all rows.  Near the end of a fit, only rows on the
border between two centres still change sides.  So each pass hands the driver
the rows nearest to a border, at most ``BORDER_ROWS`` of all models, and sums the
others.  The driver then repeats the assignment of these rows until nothing
changes, or until a centre has moved so far that other rows may follow and the
next pass is due.  The result is that of as many plain passes.

Models whose label has fewer distinct points than k get fewer centres, and a
centre without rows is dropped.  Centres are finally numbered per model in
ascending lexicographic order, so ids do not depend on seeding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from flowprofiler.operators.kernels import LEAST_MARGIN, score_kernel
from flowprofiler.operators.kernels import lloyd_kernel as _lloyd_kernel
from flowprofiler.operators.joins import join_small
from flowprofiler.sources.storage import stored

# Expected rows of each group in the sample that seeding works on.
SEED_ROWS = 2000
# Most rows that a pass hands to the driver, shared by the models still being fitted.
BORDER_ROWS = 40_000
_LLOYD_SCHEMA = "_g string, _k int, _j int, _n bigint, _sse double, _s array<double>, _e array<array<double>>"


@dataclass
class ProfileModel:
    """Fitted centres per model key (group, k), in scaled units, ids from 0.

    ``sizes`` and ``errors`` hold, per (group, k, profile_id), the row
    count and squared error of the final assignment pass.
    """

    centres: dict
    sizes: dict
    errors: dict
    group_col: str = "label"

    def select(self, k: int) -> dict:
        """Group value -> centres of the model with that k."""
        return {key[0]: c for key, c in self.centres.items() if key[1] == k}

    def centroids(self, spark: SparkSession, feature_names, k: int) -> DataFrame:
        """One row per (group, profile_id): features and centroid arrays."""
        names = [str(n) for n in feature_names]
        rows = [
            (g, int(i), names, [float(x) for x in c])
            for g, arr in sorted(self.select(k).items())
            for i, c in enumerate(arr)
        ]
        return spark.createDataFrame(
            rows, f"`{self.group_col}` string, profile_id int, features array<string>, centroid array<double>"
        )

    def summary(self, spark: SparkSession, k: int) -> DataFrame:
        """(group, profile_id, n_rows, within_ss) from the final assignment pass."""
        rows = [
            (g, int(j), int(self.sizes.get((g, k, j), 0)), float(self.errors.get((g, k, j), 0.0)))
            for g, arr in sorted(self.select(k).items())
            for j in range(len(arr))
        ]
        return spark.createDataFrame(
            rows, f"`{self.group_col}` string, profile_id int, n_rows bigint, within_ss double"
        )


def _weighted_sample(pts: DataFrame, dim: int, seed: int, rows: int) -> dict:
    """Group -> (points, weights): about ``rows`` rows that stand for all of the group.

    Half the chance of a row is equal for all, half grows with its squared
    distance to the group's mean, so small remote clusters are in; a row
    weighs the inverse of its chance.  A group of at most ``rows`` / 2 rows is
    taken whole.
    """
    x = [f"_x{i}" for i in range(dim)]
    stats = pts.groupBy("_g").agg(F.count("*").alias("_n"), F.array(*[F.avg(c) for c in x]).alias("_m"), sum((F.var_pop(c) for c in x), F.lit(0.0)).alias("_v"))
    stats = pts.sparkSession.createDataFrame(stats.collect(), stats.schema)
    away = sum(((F.col(c) - F.col("_m")[i]) ** 2 for i, c in enumerate(x)), F.lit(0.0))
    share = F.when(F.col("_v") > 0, away / F.col("_v")).otherwise(1.0)
    chance = F.least(F.lit(1.0), F.lit(0.5 * rows) * (1 + share) / F.col("_n"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_rid"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    drawn = join_small(pts, stats, "_g").select("_g", "_rid", F.array(*x).alias("_p"), chance.alias("_c")).where(draw < F.col("_c"))
    out: dict = {}
    for r in sorted(drawn.collect()):
        points, weights = out.setdefault(r["_g"], ([], []))
        points.append(r["_p"])
        weights.append(1.0 / r["_c"])
    return {g: (np.asarray(p, dtype=float), np.asarray(w)) for g, (p, w) in out.items()}


def _sample_centres(points: np.ndarray, weights: np.ndarray, k: int, rng, starts: int = 4, steps: int = 100) -> np.ndarray:
    """The best of a few weighted k-means fits of a small sample; fewer centres if it has fewer distinct points."""
    best = (np.inf, points[:1])
    for _ in range(starts):
        centres = [points[rng.choice(len(points), p=weights / weights.sum())]]
        near = ((points - centres[0]) ** 2).sum(axis=1)
        while len(centres) < k and (near * weights).sum() > 0:
            centres.append(points[rng.choice(len(points), p=near * weights / (near * weights).sum())])
            near = np.minimum(near, ((points - centres[-1]) ** 2).sum(axis=1))
        fit = np.array(centres)
        for _ in range(steps):
            squares = np.stack([((points - c) ** 2).sum(axis=1) for c in fit])
            owner = squares.argmin(axis=0)
            new = np.array([np.average(points[owner == j], axis=0, weights=weights[owner == j]) if (owner == j).any() else c for j, c in enumerate(fit)])
            if np.allclose(new, fit, rtol=0, atol=1e-9):
                break
            fit = new
        cost = float((squares.min(axis=0) * weights).sum())
        if cost < best[0]:
            best = (cost, fit)
    return best[1]


def _reduce_lloyd(partials: DataFrame) -> list:
    return (
        partials.groupBy("_g", "_k", "_j")
        .agg(
            F.sum("_n").alias("_n"),
            F.sum("_sse").alias("_sse"),
            vector_to_array(Summarizer.sum(array_to_vector(F.col("_s")))).alias("_s"),
            F.flatten(F.collect_list("_e")).alias("_e"),
        )
        .collect()
    )


def feature_dim(points: DataFrame, features_col: str) -> int:
    """The length of the array column, read from one row."""
    row = points.select(F.size(F.col(features_col)).alias("n")).first()
    return int(row["n"]) if row is not None else 0


def coordinates(features_col: str, dim: int, prefix: str = "_x") -> list[Column]:
    """The array's elements as scalar columns, so task kernels receive one block per batch."""
    return [F.expr(f"{features_col}[{i}]").alias(f"{prefix}{i}") for i in range(dim)]


def _points_frame(points: DataFrame, group_col: str, features_col: str, dim: int, row_id: str | None = None) -> DataFrame:
    number = F.monotonically_increasing_id() if row_id is None else F.xxhash64(F.col(row_id))
    return points.select(F.col(group_col).cast("string").alias("_g"), *coordinates(features_col, dim), number.alias("_rid")).where(
        F.col("_g").isNotNull()
    )


def _reach(margins: np.ndarray | None, moved: float, most_rows: int) -> float:
    """How far centres may move so that at most ``most_rows`` rows can change sides.

    ``margins`` counts rows per bin of their margins before the centres moved by
    ``moved``, which changes a margin by twice as much at most.
    """
    if margins is None:
        return 0.0
    few = int(np.searchsorted(np.cumsum(margins), most_rows, "right"))
    return max(0.0, LEAST_MARGIN * 2.0 ** (few - 1) / 2 - moved) if few else 0.0


def _settle(centres: np.ndarray, sums: np.ndarray, counts: np.ndarray, border: np.ndarray, reach: float, tol: float) -> tuple[np.ndarray, bool]:
    """Move centres to the means of their rows as long as just ``border`` rows can change sides.

    ``sums`` and ``counts`` describe the other rows.  Returns the centres and
    whether they have settled: no coordinate moved by more than ``tol`` of itself.
    """
    now = centres
    while True:
        total, n = sums.copy(), counts.astype(float)
        if len(border):
            owner = np.stack([((border - c) ** 2).sum(axis=1) for c in now]).argmin(axis=0)
            np.add.at(total, owner, border)
            np.add.at(n, owner, 1)
        new = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], now)
        settled = np.allclose(new, now, rtol=tol, atol=1e-12)
        now = new
        if settled or np.sqrt(((now - centres) ** 2).sum(axis=1)).max() >= reach:
            return now, settled


def _only(pts: DataFrame, models: dict) -> DataFrame:
    """The rows of groups that still have a model to update.

    Groups whose models have converged (or stopped growing) are filtered
    out in the JVM, so their rows are not sent to the task kernel again.
    """
    return pts.where(F.col("_g").isin(sorted({key[0] for key in models})))


def fit_profiles(
    points: DataFrame,
    group_col: str = "label",
    features_col: str = "scaled",
    k: int | list[int] = 3,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-5,
    dim: int | None = None,
    row_id: str | None = None,
) -> ProfileModel:
    """Fit k-means for every group value, all groups sharing each pass.

    ``points`` holds the group column and an array<double> column of
    ``dim`` elements; persist it first, since every pass reads it.  A list
    for ``k`` fits one model per (group, k), for sweeps.  A model is done when no
    coordinate of its centres moves by more than ``tol`` of its value, or after
    ``max_iter`` passes.  With the name of an id column as ``row_id``, the fit does
    not depend on how the rows are partitioned.
    """
    ks = [int(v) for v in (k if isinstance(k, (list, tuple)) else [k])]
    dim = feature_dim(points, features_col) if dim is None else dim
    pts = _points_frame(points, group_col, features_col, dim, row_id)

    # Two passes draw a sample for all models; its own best fit is the start.
    sample = _weighted_sample(pts, dim, seed, SEED_ROWS)
    rng = np.random.default_rng(seed)
    model = {(g, v): _sample_centres(*sample[g], v, rng) for g in sorted(sample) for v in ks}

    # Lloyd iterations; converged models drop out of later passes.
    active, margins, moved = set(model), {}, {}
    for _ in range(max_iter):
        if not active:
            break
        part = {key: model[key] for key in active}
        reach = {key: _reach(margins.get(key), moved.get(key, 0.0), BORDER_ROWS // len(active)) for key in active}
        found: dict = {key: (np.zeros(c.shape), np.zeros(len(c)), []) for key, c in part.items()}
        for r in _reduce_lloyd(_only(pts, part).mapInPandas(_lloyd_kernel(part, reach), _LLOYD_SCHEMA)):
            key = (r["_g"], r["_k"])
            if r["_j"] < 0:
                margins[key] = np.asarray(r["_s"])
            else:
                sums, counts, border = found[key]
                sums[r["_j"]], counts[r["_j"]] = r["_s"], r["_n"]
                border += r["_e"]
        for key, (sums, counts, border) in found.items():
            model[key], settled = _settle(part[key], sums, counts, np.array(border), reach[key], tol)
            moved[key] = float(np.sqrt(((model[key] - part[key]) ** 2).sum(axis=1)).max())
            if settled:
                active.remove(key)

    # Measure the final assignment of every model in one pass, drop centres
    # without a row, and number the others by ascending lexicographic order.
    final = {(r["_g"], r["_k"], r["_j"]): r for r in _reduce_lloyd(pts.mapInPandas(_lloyd_kernel(model), _LLOYD_SCHEMA))} if model else {}
    ordered, sizes, errors = {}, {}, {}
    for key, c in model.items():
        order = [int(j) for j in np.lexsort(c.T[::-1]) if (*key, int(j)) in final]
        ordered[key] = c[order]
        for new, old in enumerate(order):
            sizes[(*key, new)] = int(final[(*key, old)]["_n"])
            errors[(*key, new)] = float(final[(*key, old)]["_sse"])
    return ProfileModel(ordered, sizes, errors, group_col)


def group_spread(points: DataFrame, group_col: str = "label", features_col: str = "scaled") -> dict:
    """Per group: (row count, sum of squared distances to the group mean).

    Two light passes -- the mean per group, then squared distances to it --
    so the total has no cancellation error.
    """
    dim = feature_dim(points, features_col)
    pts = _points_frame(points, group_col, features_col, dim)
    sums = pts.groupBy("_g").agg(*[F.avg(f"_x{i}").alias(f"_m{i}") for i in range(dim)]).collect()
    one = {(r["_g"], 1): np.array([[r[f"_m{i}"] for i in range(dim)]], dtype=float) for r in sums}
    rows = _reduce_lloyd(pts.mapInPandas(_lloyd_kernel(one), _LLOYD_SCHEMA))
    return {r["_g"]: (int(r["_n"]), float(r["_sse"])) for r in rows if r["_j"] >= 0}


def assign_profiles(
    points: DataFrame, centres: dict, group_col: str = "label", features_col: str = "scaled"
) -> DataFrame:
    """Add ``profile_id`` and ``distance``: the nearest centre of the row's own group.

    ``centres`` maps a group value to its centres (k x d, row i is profile
    i), e.g. ``model.select(3)``.  Rows whose group has no centres drop out;
    ties go to the lowest profile id.  A NumPy kernel scores each task's rows
    against the few centres it closes over; every other column passes
    through.
    """
    groups = {
        g: {"ids": np.arange(len(c), dtype=np.int32), "centres": np.asarray(c, dtype=float)}
        for g, c in centres.items()
    }
    schema = StructType(points.schema.fields + [StructField("profile_id", IntegerType()), StructField("distance", DoubleType())])
    return points.mapInPandas(score_kernel(groups, group_col, features_col, project=False), schema)


def score_profiles(
    points: DataFrame,
    centres: dict,
    axes: dict | None = None,
    keep: tuple[str, ...] = (),
    group_col: str = "label",
    features_col: str = "scaled",
    dim: int | None = None,
) -> DataFrame:
    """(group, keep..., profile_id, distance[, pc1, pc2]) for every row of a profiled group.

    One task-kernel pass assigns each row to its nearest centre and, with
    ``axes`` (group -> axes over all coordinates), projects it.  The point
    reaches the kernel as scalar columns and does not come back, so the
    output is narrow.
    """
    dim = feature_dim(points, features_col) if dim is None else dim
    groups = {
        g: {
            "ids": np.arange(len(c), dtype=np.int32),
            "centres": np.asarray(c, dtype=float),
            "axes": None if axes is None else axes.get(g),
        }
        for g, c in centres.items()
        if axes is None or g in axes
    }
    cols = [f"_x{i}" for i in range(dim)]
    narrow = points.select(F.col(group_col), *[F.col(f"`{c}`") for c in keep], *coordinates(features_col, dim))
    fields = [f for f in narrow.schema.fields if f.name not in cols]
    fields += [StructField("profile_id", IntegerType()), StructField("distance", DoubleType())]
    if axes is not None:
        fields += [StructField("pc1", DoubleType()), StructField("pc2", DoubleType())]
    kernel = score_kernel(groups, group_col, cols, project=axes is not None, drop_point=True)
    return narrow.mapInPandas(kernel, StructType(fields))


def profile_centroids(spark: SparkSession, model: ProfileModel, feature_names, k: int = 3) -> DataFrame:
    """(label, profile_id, features, centroid) of a fitted model, in scaled units."""
    return model.centroids(spark, feature_names, k)


def fingerprints(assigned: DataFrame, features: list[str], group_cols: tuple[str, ...] = ("label",)) -> DataFrame:
    """Per (group, profile_id): n_rows and the mean of each of ``features``.

    ``assigned`` carries the features in original units after filling.
    """
    return assigned.groupBy(*group_cols, "profile_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(F.col(f"`{f}`")).alias(f) for f in features]
    )


def adjusted_rand(counts: DataFrame, group_col: str = "label") -> DataFrame:
    """(group, adjusted_rand): how far two groupings of each group's rows agree, 1 if they are the same.

    ``counts`` holds, per group, ``n`` rows for every pair of classes ``a`` and
    ``b`` that occurs.
    """

    def pairs(n: Column) -> Column:
        return n.cast("double") * (n - 1) / 2

    def pairs_within(*by: str) -> DataFrame:
        classes = counts.groupBy(group_col, *by).agg(F.sum("n").alias("n"))
        return classes.groupBy(group_col).agg(F.sum(pairs(F.col("n"))).alias("_".join(("in", *by))))

    table = pairs_within()
    for by in (("a",), ("b",), ("a", "b")):
        table = table.join(pairs_within(*by), group_col)
    chance = F.col("in_a") * F.col("in_b") / F.col("in")
    most = (F.col("in_a") + F.col("in_b")) / 2
    same = (F.col("in_a") == F.col("in_a_b")) & (F.col("in_b") == F.col("in_a_b"))
    return table.select(group_col, F.when(same, 1.0).otherwise((F.col("in_a_b") - chance) / (most - chance)).alias("adjusted_rand"))


def refit_agreement(points: DataFrame, half: str, k: int = 3, seed: int = 42, dim: int | None = None) -> DataFrame:
    """(label, n_rows, n_profiles_a, n_profiles_b, adjusted_rand): profiles fitted on two halves of each label.

    ``half`` is a column of ``points`` that holds 'A' or 'B'; persist them first.
    Both halves of all labels are fitted together.  Then every row takes the
    nearest centre of either fit.  A half with fewer than ``k`` rows is not
    fitted, which leaves the agreement NULL.
    """
    spark = points.sparkSession
    parts = points.withColumn("_part", F.concat(half, "label"))
    sizes = {r["_part"]: r["count"] for r in parts.groupBy("_part").count().collect()}
    fitted = sorted(p for p, n in sizes.items() if n >= k)
    centres = fit_profiles(parts.where(F.col("_part").isin(fitted)), "_part", k=k, seed=seed, dim=dim).select(k)
    labels = sorted({p[1:] for p in sizes})
    both = [g for g in labels if f"A{g}" in centres and f"B{g}" in centres]
    rows = [(g, sum(sizes.get(h + g, 0) for h in "AB"), *(len(centres.get(h + g, ())) for h in "AB")) for g in labels]
    table = spark.createDataFrame(rows, "label string, n_rows bigint, n_profiles_a int, n_profiles_b int")
    first = assign_profiles(points.where(F.col("label").isin(both)).select("label", "scaled"), {g: centres[f"A{g}"] for g in both})
    second = score_profiles(first.withColumnRenamed("profile_id", "a"), {g: centres[f"B{g}"] for g in both}, keep=("a",), dim=dim)
    counts = stored(second.groupBy("label", "a", F.col("profile_id").alias("b")).agg(F.count("*").alias("n")))
    return table.join(adjusted_rand(counts), "label", "left")
