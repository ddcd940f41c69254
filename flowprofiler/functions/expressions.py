"""Reusable Spark column expressions.

Everything here is a built-in Spark SQL expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

_TWO_POW_32 = 4294967296.0


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def finite_or_null(name: str, dtype: DataType) -> Column:
    """The column as double, with NaN and +/-Infinity turned into NULL."""
    return F.expr(finite_sql(name, dtype))


def filled(name: str, dtype: DataType) -> Column:
    """The column as double, with NULL, NaN and +/-Infinity replaced by 0."""
    return F.expr(filled_sql(name, dtype))


def hashed_uniform(*parts: Column | str | int) -> Column:
    """A uniform draw in (0, 1) from the MD5 of the parts joined by ':'.

    The first 8 hex digits of the digest form an integer ``h`` and the draw
    is ``(h + 0.5) / 2**32``.  The value depends only on the parts, so
    samples do not change with partitioning and other engines can
    reproduce them.
    """
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    digest = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_32)


def hashed_normal(*parts: Column | str | int) -> Column:
    """A standard normal draw by Box-Muller from two hashed uniforms.

    The radius uses the parts followed by 'a', the angle the parts followed
    by 'b'.
    """
    u_a = hashed_uniform(*parts, "a")
    u_b = hashed_uniform(*parts, "b")
    return F.sqrt(F.lit(-2.0) * F.log(u_a)) * F.cos(F.lit(2.0 * math.pi) * u_b)


def display_name(c: Column) -> Column:
    """'flow_bytes_s' -> 'Flow Bytes S': underscores to spaces, words capitalized."""
    return F.initcap(F.regexp_replace(c, "_", " "))


def standard_normal_cdf(x: Column) -> Column:
    """Phi(x), accurate to about 1e-15.

    Spark SQL has no error function; this sums its series
    exp(-z^2) * (z + 2 z^3 / 3 + 4 z^5 / 15 + ...), which has settled after 150
    terms for any z up to 6, where the function is 1 to double precision.
    """
    z = F.least(F.abs(x) / F.lit(math.sqrt(2.0)), F.lit(6.0))

    def add(state: Column, n: Column) -> Column:
        term = state["term"] * 2 * z * z / (2 * n + 1)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    series = F.aggregate(F.sequence(F.lit(1), F.lit(150)), F.struct(z.alias("term"), z.alias("total")), add, lambda state: state["total"])
    return F.lit(0.5) * (F.lit(1.0) + F.signum(x) * F.lit(2.0 / math.sqrt(math.pi)) * F.exp(-z * z) * series)


def squared_distance_n(a: Column, b: Column, n: int) -> Column:
    """Squared Euclidean distance over the first ``n`` elements, unrolled.

    With the length known on the driver, the sum is plain arithmetic on
    array elements and stays inside generated code (lambda functions over
    arrays would be interpreted row by row).  Arrays may be shorter than
    ``n``; the distance then runs over their own length, and is NULL if one of
    them is NULL.
    """
    total = F.when(a.isNotNull() & b.isNotNull(), F.lit(0.0))
    for i in range(n):
        total = total + F.coalesce(F.pow(F.get(a, F.lit(i)) - F.get(b, F.lit(i)), 2), F.lit(0.0))
    return total


def with_nearest(df, point: str, centres: str, k: int, n: int, out: str = "_nn"):
    """Add ``out``: the nearest of up to ``k`` centres of ``centres``.

    ``centres`` is an array of exactly ``k`` struct<profile_id, centroid>
    entries, padded with NULL centroids where a group has fewer.  ``out`` is
    struct<sq_dist, profile_id>; ties go to the lower profile id.  Each
    distance is computed once, in its own column, so generated code stays
    small.
    """
    dists = [squared_distance_n(F.col(point), F.col(centres)[j]["centroid"], n).alias(f"{out}_d{j}") for j in range(k)]
    staged = df.select("*", *dists)
    options = [
        F.when(
            F.col(f"{out}_d{j}").isNotNull(),
            F.struct(F.col(f"{out}_d{j}").alias("sq_dist"), F.col(centres)[j]["profile_id"].alias("profile_id")),
        )
        for j in range(k)
    ]
    best = options[0] if k == 1 else F.least(*options)
    return staged.withColumn(out, best).drop(*[f"{out}_d{j}" for j in range(k)])


def quoted(name: str) -> str:
    """A column name quoted for a SQL expression string."""
    return "`" + name.replace("`", "``") + "`"


def finite_sql(name: str, dtype: DataType) -> str:
    """SQL text of :func:`finite_or_null`, parsed once on the JVM side."""
    q = quoted(name)
    if not is_floating(dtype):
        return f"CAST({q} AS DOUBLE)"
    return f"CASE WHEN isnan({q}) OR abs({q}) = double('inf') THEN NULL ELSE CAST({q} AS DOUBLE) END"


def filled_sql(name: str, dtype: DataType) -> str:
    """SQL text of :func:`filled`: NULL, NaN and +/-Infinity become 0."""
    return f"coalesce({finite_sql(name, dtype)}, 0D)"
