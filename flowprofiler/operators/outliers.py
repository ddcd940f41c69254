"""Flows that fit their own behaviour profile badly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowprofiler.operators.joins import join_small


def profile_outliers(scored: DataFrame, centroids: DataFrame, names: list[str] | tuple[str, ...], key: str = "flow_uid", deviations: float = 3.0) -> DataFrame:
    """Each outlying flow with the feature that sets it apart most from its profile.

    ``scored`` has the key, label, profile_id and distance, and two arrays in the order
    of ``names``: ``features`` in original units and ``scaled``.  ``centroids`` has
    label, profile_id and centroid in scaled units.  A flow is an outlier if its distance exceeds its
    profile's mean by more than ``deviations`` population standard deviations.
    Repeated rows count each time in these, but an outlier is returned once.
    """
    # Equal distances can differ from their computed mean in the last digits, which must not count.
    limit = (F.avg("distance") + deviations * F.stddev_pop("distance")) * (1 + 1e-9)
    means = F.array(*[F.avg(F.col("features")[i]) for i in range(len(names))])
    usual = scored.groupBy("label", "profile_id").agg(limit.alias("limit"), means.alias("means"))
    usual = usual.join(centroids.select("label", "profile_id", "centroid"), ["label", "profile_id"])
    far = join_small(scored, usual, ["label", "profile_id"]).where(F.col("distance") > F.col("limit"))
    # Only outliers get here, so a lambda is fast enough.
    described = F.arrays_zip(F.array(*map(F.lit, names)).alias("feature"), F.col("features").alias("value"), "scaled", "centroid", "means")
    apart = F.array_min(F.transform(described, lambda f: F.struct(
        (-F.abs(f["scaled"] - f["centroid"])).alias("rank"), f["feature"].alias("feature"), f["value"].alias("value"), f["means"].alias("profile_mean")
    )))
    found = far.select(key, "label", "profile_id", "distance", apart.alias("apart")).dropDuplicates([key])
    return found.select(key, "label", "profile_id", "distance", "apart.feature", "apart.value", "apart.profile_mean")
