"""The published centroid catalogue: current versions, drift and flow scoring.

The catalogue is stored long, one row per (model_version, label,
profile_id, feature).  Resolution keeps, for each label, the version with
the latest publication time that contains it; every step here is a
grouping or a window partitioned by label, never a pass over all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowprofiler.functions.expressions import quoted
from flowprofiler.operators.joins import join_small
from flowprofiler.operators.labels import strip_ws
from flowprofiler.operators.prepare import STATISTICS_CTE

# A catalogue of at most this many labels also becomes a filter of the flow scan.
FILTERED_LABELS = 1_000

# Most coordinates of one label for which distances are written out as plain arithmetic;
# the generated code of a step has a size limit.
UNROLLED_COORDINATES = 200

LATEST_SIGNATURES_SQL = """
WITH s AS (
  SELECT model_version, trim(label) AS label, profile_id, feature, coord, published_at
  FROM signature_centroids
), v AS (
  SELECT label, model_version,
         row_number() OVER (PARTITION BY label ORDER BY max(published_at) DESC, model_version DESC) AS rn
  FROM s GROUP BY label, model_version
)
SELECT s.label, s.profile_id, s.model_version,
       list(s.feature ORDER BY s.feature) AS features,
       list(s.coord ORDER BY s.feature) AS centroid,
       count(s.coord) = count(*) AS complete
FROM s JOIN v ON s.label = v.label AND s.model_version = v.model_version AND v.rn = 1
GROUP BY s.label, s.profile_id, s.model_version
"""

SIGNATURE_VERSION_DRIFT_SQL = """
WITH s AS (
  SELECT model_version, trim(label) AS label, profile_id, feature, coord FROM signature_centroids
), a AS (SELECT * FROM s WHERE model_version = 'v2026.02'),
   b AS (SELECT * FROM s WHERE model_version = 'v2026.03'),
both_profiles AS (
  SELECT DISTINCT a.label, a.profile_id FROM a
  JOIN b ON a.label = b.label AND a.profile_id = b.profile_id
), shared AS (
  SELECT a.label, a.profile_id, count(*) AS n_shared, sum((a.coord - b.coord) * (a.coord - b.coord)) AS ss
  FROM a JOIN b ON a.label = b.label AND a.profile_id = b.profile_id AND a.feature = b.feature
  WHERE a.coord IS NOT NULL AND b.coord IS NOT NULL
  GROUP BY a.label, a.profile_id
)
SELECT p.label, p.profile_id, coalesce(s.n_shared, 0) AS n_shared, sqrt(coalesce(s.ss, 0.0)) AS shift
FROM both_profiles p LEFT JOIN shared s ON p.label = s.label AND p.profile_id = s.profile_id
"""


# Reference SQL (DuckDB) for catalogue scoring, used by tests: each flow of a
# catalogue label with its nearest current, complete profile.
_ASSIGNED = (
    STATISTICS_CTE
    + """
, s AS (
  SELECT model_version, trim(label) AS label, profile_id, feature, coord, published_at FROM signature_centroids
), ver AS (
  SELECT label, model_version,
         row_number() OVER (PARTITION BY label ORDER BY max(published_at) DESC, model_version DESC) AS rn
  FROM s GROUP BY label, model_version
), cur AS (
  SELECT s.label, s.profile_id, s.feature, s.coord FROM s
  JOIN ver ON s.label = ver.label AND s.model_version = ver.model_version AND ver.rn = 1
), cent AS (
  SELECT cur.* FROM cur JOIN (
    SELECT label, profile_id FROM cur GROUP BY label, profile_id HAVING count(coord) = count(*)
  ) k USING (label, profile_id)
), x AS (
  SELECT u.rid, u.flow_uid, u.label, u.column_name AS feature,
         CASE WHEN st.scale > 0 THEN (CASE WHEN isfinite(u.v) THEN u.v ELSE 0 END) / st.scale ELSE 0 END AS x
  FROM u JOIN st USING (column_name) WHERE st.stddev_pop > 0
), d AS (
  SELECT x.rid, x.flow_uid, x.label, c.profile_id, sum((x.x - c.coord) * (x.x - c.coord)) AS sq
  FROM x JOIN cent c ON x.label = c.label AND x.feature = c.feature
  GROUP BY x.rid, x.flow_uid, x.label, c.profile_id
), a AS (
  SELECT rid, flow_uid, label, arg_min(profile_id, struct_pack(q := sq, p := profile_id)) AS profile_id,
         sqrt(min(sq)) AS distance
  FROM d GROUP BY rid, flow_uid, label
)
"""
)

ASSIGN_PROFILES_SQL = _ASSIGNED + "SELECT flow_uid, label, profile_id, distance FROM a"

PROFILE_FINGERPRINTS_SQL = (
    _ASSIGNED
    + """
, f AS (
  SELECT row_number() OVER () AS rid,
         coalesce(CAST(flow_duration AS DOUBLE), 0) AS flow_duration,
         coalesce(CAST(total_fwd_packets AS DOUBLE), 0) AS total_fwd_packets,
         CASE WHEN isfinite(flow_bytes_s) THEN flow_bytes_s ELSE 0 END AS flow_bytes_s
  FROM flow_records
)
SELECT a.label, a.profile_id, count(*) AS n_rows, avg(f.flow_duration) AS flow_duration,
       avg(f.total_fwd_packets) AS total_fwd_packets, avg(f.flow_bytes_s) AS flow_bytes_s
FROM a JOIN f USING (rid) GROUP BY a.label, a.profile_id
"""
)


def _trimmed(signatures: DataFrame) -> DataFrame:
    return signatures.withColumn("label", strip_ws(F.col("label")))


def current_versions(signatures: DataFrame) -> DataFrame:
    """(label, model_version): per trimmed label, the latest-published version containing it."""
    s = _trimmed(signatures)
    per = s.groupBy("label", "model_version").agg(F.max("published_at").alias("_at"))
    w = Window.partitionBy("label").orderBy(F.desc("_at"), F.desc("model_version"))
    return per.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select("label", "model_version")


def latest_signatures(signatures: DataFrame) -> DataFrame:
    """(label, profile_id, model_version, features, centroid, complete) of the current versions.

    Features are sorted by name and the centroid follows that order;
    ``complete`` is false when a coordinate is NULL.
    """
    s = _trimmed(signatures)
    current = current_versions(signatures)
    rows = s.join(current, on=["label", "model_version"], how="inner")
    return (
        rows.groupBy("label", "profile_id", "model_version")
        .agg(
            F.array_sort(F.collect_list(F.struct("feature", "coord"))).alias("_fc"),
            (F.count("coord") == F.count(F.lit(1))).alias("complete"),
        )
        .select(
            "label",
            "profile_id",
            "model_version",
            F.col("_fc.feature").alias("features"),
            F.col("_fc.coord").alias("centroid"),
            "complete",
        )
    )


def signature_centroids(signatures: DataFrame) -> DataFrame:
    """(label, profile_id, features, centroid) of complete profiles of the current versions."""
    return latest_signatures(signatures).where("complete").select("label", "profile_id", "features", "centroid")


def signature_version_drift(signatures: DataFrame, older: str, newer: str) -> DataFrame:
    """(label, profile_id, n_shared, shift): centroid movement between two versions.

    Profiles in both versions only; the distance runs over the features with
    a non-NULL coordinate in both.
    """
    s = _trimmed(signatures)
    a = s.where(F.col("model_version") == older).select(
        "label", "profile_id", "feature", F.col("coord").alias("_a")
    )
    b = s.where(F.col("model_version") == newer).select(
        "label", "profile_id", "feature", F.col("coord").alias("_b")
    )
    both = a.select("label", "profile_id").distinct().join(
        b.select("label", "profile_id").distinct(), on=["label", "profile_id"], how="inner"
    )
    shared = (
        a.join(b, on=["label", "profile_id", "feature"], how="inner")
        .where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
        .groupBy("label", "profile_id")
        .agg(
            F.count(F.lit(1)).alias("n_shared"),
            F.sum((F.col("_a") - F.col("_b")) * (F.col("_a") - F.col("_b"))).alias("_ss"),
        )
    )
    return both.join(shared, on=["label", "profile_id"], how="left").select(
        "label",
        "profile_id",
        F.coalesce(F.col("n_shared"), F.lit(0).cast("bigint")).alias("n_shared"),
        F.sqrt(F.coalesce(F.col("_ss"), F.lit(0.0))).alias("shift"),
    )


def catalogue_features(centroids: DataFrame, columns: list[str]) -> list[str]:
    """Those of a flow table's ``columns`` that some profile of a centroid table uses."""
    rows = centroids.select(F.explode("features").alias("feature")).where(F.col("feature").isin(list(columns))).distinct().collect()
    return sorted(r["feature"] for r in rows)


def profiles_by_label(centroids: DataFrame, kept: list[str] | tuple[str, ...]) -> DataFrame:
    """(label, profiles): each label's centres, mapped onto positions of the ``kept`` features.

    A profile is struct<profile_id, centre>, its centre a list of
    struct<position, coord> in which a feature absent from ``kept`` is skipped.
    """
    position = F.array_position(F.array(*[F.lit(f) for f in kept]).cast("array<string>"), F.col("feature")).cast("int") - 1
    coords = centroids.select(
        "label", "profile_id", F.arrays_zip(F.col("features").alias("feature"), F.col("centroid").alias("coord")).alias("pairs")
    ).select("label", "profile_id", F.explode_outer("pairs").alias("pair")).select("label", "profile_id", "pair.*")
    centres = coords.withColumn("position", position).groupBy("label", "profile_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("position") >= 0, F.struct("position", "coord")))).alias("centre")
    )
    return centres.groupBy("label").agg(F.collect_list(F.struct("profile_id", "centre")).alias("profiles"))


def score_against_catalogue(
    scaled: DataFrame, profiles: DataFrame, features_col: str = "scaled", label_col: str = "label"
) -> DataFrame:
    """Add profile_id and distance: each flow's nearest profile of its own label.

    ``profiles`` comes from :func:`profiles_by_label`.  Labels match exactly (the
    catalogue's labels are trimmed, the flows' are not); flows of other labels
    drop out.  Ties go to the lowest profile id.  Flows meet their label's
    profiles in a join, so a catalogue of any size can be used.  That of few
    labels also filters the scan, and its distances are plain arithmetic in
    generated code.
    """
    few = profiles.limit(FILTERED_LABELS + 1).collect()
    if len(few) > FILTERED_LABELS:
        return _nearest_by_lists(scaled, profiles, features_col, label_col)
    known = scaled.where(F.col(label_col).isin([r["label"] for r in few]))
    width = max((len(r["profiles"]) for r in few), default=1)
    positions = sorted({c["position"] for r in few for p in r["profiles"] for c in p["centre"]})
    if width * len(positions) > UNROLLED_COORDINATES:
        return _nearest_by_lists(known, profiles, features_col, label_col)

    rows = []
    for r in few:
        found = sorted(r["profiles"], key=lambda p: p["profile_id"])
        coords = [{c["position"]: c["coord"] for c in p["centre"]} for p in found]
        ids = [p["profile_id"] for p in found]
        rows.append((r["label"], *(ids + [None] * (width - len(ids))), *(c.get(i) for c in coords + [{}] * (width - len(ids)) for i in positions)))
    columns = [f"_id{j} int" for j in range(width)] + [f"_c{j}_{i} double" for j in range(width) for i in positions]
    catalogue = scaled.sparkSession.createDataFrame(rows, ", ".join([f"{quoted(label_col)} string", *columns]))
    point = quoted(features_col)

    def squares(j: int) -> Column:
        """Over the profile's own features; NULL where the label has no such profile."""
        terms = [f"coalesce(({point}[{i}] - _c{j}_{i}) * ({point}[{i}] - _c{j}_{i}), 0D)" for i in positions]
        return F.expr(f"CASE WHEN _id{j} IS NOT NULL THEN {' + '.join(['0D', *terms])} END").alias(f"_d{j}")

    joined = join_small(known, catalogue, label_col, known_rows=len(rows))
    own = [F.col(quoted(c)) for c in scaled.columns]
    measured = joined.select(*own, *[f"_id{j}" for j in range(width)], *map(squares, range(width)))
    least = F.least(*[F.col(f"_d{j}") for j in range(width)]) if width > 1 else F.col("_d0")
    measured = measured.withColumn("_least", least)
    first = F.coalesce(*[F.when(F.col(f"_d{j}") == F.col("_least"), F.col(f"_id{j}")) for j in range(width)])
    return measured.select(*own, first.alias("profile_id"), F.sqrt("_least").alias("distance"))


def _nearest_by_lists(scaled: DataFrame, profiles: DataFrame, features_col: str, label_col: str) -> DataFrame:
    """The same for a catalogue of any size, whose profiles stay lists of coordinates."""
    point = F.col(features_col)

    def candidate(profile: Column) -> Column:
        squares = F.aggregate(
            profile["centre"], F.lit(0.0), lambda total, c: total + F.pow(F.get(point, c["position"]) - c["coord"], F.lit(2.0))
        )
        return F.struct(squares.alias("squares"), profile["profile_id"].alias("profile_id"))

    joined = join_small(scaled, profiles.withColumnRenamed("label", label_col), label_col)
    nearest = joined.withColumn("_nearest", F.array_min(F.transform("profiles", candidate)))
    return nearest.select(
        *[F.col(quoted(c)) for c in scaled.columns],
        F.col("_nearest.profile_id").cast("int").alias("profile_id"),
        F.sqrt("_nearest.squares").alias("distance"),
    )


def match_catalogue(fitted: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(label, profile_id, catalogue_profile_id, n_shared, distance) per fitted profile.

    Both tables hold (label, profile_id, features, centroid) in the same
    scaled units.  Each fitted profile of a catalogue label is matched with
    the nearest catalogue profile of that label, by Euclidean distance over
    the features both describe (ties to the lower catalogue id).  Both sides
    are unnested to one row per coordinate and joined on (label, feature);
    the sizes are labels x profiles x features.
    """

    def long(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "label",
            F.col("profile_id").alias(f"{prefix}_id"),
            F.inline(F.arrays_zip(F.col("features").alias("feature"), F.col("centroid").alias("coord"))),
        ).withColumnRenamed("coord", f"{prefix}_coord")

    pairs = long(fitted, "fit").join(long(catalogue, "cat"), on=["label", "feature"], how="inner")
    dist = pairs.groupBy("label", "fit_id", "cat_id").agg(
        F.count(F.lit(1)).alias("n_shared"),
        F.sqrt(F.sum((F.col("fit_coord") - F.col("cat_coord")) ** 2)).alias("distance"),
    )
    w = Window.partitionBy("label", "fit_id").orderBy("distance", "cat_id")
    return (
        dist.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            "label",
            F.col("fit_id").alias("profile_id"),
            F.col("cat_id").alias("catalogue_profile_id"),
            "n_shared",
            "distance",
        )
    )


def add_version(signatures: DataFrame, centroids: DataFrame, version: str) -> DataFrame:
    """The catalogue with ``centroids`` as its rows of ``version``, in place of earlier ones.

    ``centroids`` has label, profile_id, features and centroid.  Labels with
    surrounding white space are left out, because readers of the catalogue trim
    labels.  New rows are numbered after all others and published now, or just
    after the latest other version if that lies ahead.
    """
    others = signatures.where(~F.col("model_version").eqNullSafe(F.lit(version)))
    last_id, last_at = others.agg(F.max("signature_id"), F.unix_micros(F.max("published_at"))).first()
    new = centroids.where(strip_ws(F.col("label")) == F.col("label")).select(
        "label", "profile_id", F.inline(F.arrays_zip(F.col("features").alias("feature"), F.col("centroid").alias("coord")))
    )
    # The window sorts one row for each profile and feature.
    number = F.row_number().over(Window.orderBy("label", "profile_id", "feature"))
    new = new.select(
        (F.lit(last_id or 0) + number).cast("long").alias("signature_id"), F.lit(version).alias("model_version"), "label", "profile_id",
        "feature", "coord", F.greatest(F.current_timestamp(), F.timestamp_micros(F.lit((last_at or 0) + 1_000_000))).alias("published_at"),
    )
    return others.select(*new.columns).unionByName(new)
