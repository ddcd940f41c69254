"""Cleaning of flow tables: names, label, feature choice, constants, missing values.

Statistics over every candidate feature come from a single aggregation
pass; only one row per feature reaches the driver, so the cost on the
driver depends on the number of features, never on the number of flows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
)

from flowprofiler.functions.expressions import filled, filled_sql, finite_or_null, finite_sql, is_floating, quoted
from flowprofiler.functions.names import find_label_column, normalize_name, normalized_names

LABEL = "label"

# Reference SQL (DuckDB) restating the per-feature jobs over the flow_records
# table, used by tests.  It names that table's candidate features explicitly.

# The int and double columns of flow_records, in schema order.
FLOW_RECORD_FEATURES = (
    "src_port", "destination_port", "protocol", "flow_duration", "total_fwd_packets", "total_backward_packets",
    "fwd_packets_length_total", "bwd_packets_length_total", "fwd_packet_length_max", "fwd_packet_length_mean",
    "bwd_packet_length_mean", "flow_bytes_s", "flow_packets_s", "flow_iat_mean", "flow_iat_max", "fwd_iat_total",
    "syn_flag_count", "ack_flag_count", "psh_flag_count", "urg_flag_count", "bwd_psh_flags", "fwd_urg_flags",
    "fwd_avg_bytes_bulk", "init_fwd_win_bytes", "init_bwd_win_bytes", "packet_length_mean", "packet_length_std",
    "down_up_ratio", "active_mean", "idle_mean",
)

_AS_DOUBLE = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in FLOW_RECORD_FEATURES)
_NAMES = ", ".join(FLOW_RECORD_FEATURES)
_QUOTED = ", ".join(f"'{f}'" for f in FLOW_RECORD_FEATURES)
_ORDER = ", ".join(f"('{f}', {i})" for i, f in enumerate(FLOW_RECORD_FEATURES))

# One row per (flow row, feature) with the raw value as double; rid tells rows apart.
_LONG = f"""
w AS (
  SELECT row_number() OVER () AS rid, flow_uid, label, {_AS_DOUBLE} FROM flow_records
), u AS (
  SELECT rid, flow_uid, label, unnest([{_QUOTED}]) AS column_name, unnest([{_NAMES}]) AS v FROM w
), o AS (SELECT * FROM (VALUES {_ORDER}) AS t(column_name, ord))
"""

STATISTICS_CTE = f"""
WITH {_LONG}, st AS (
  SELECT column_name,
         count(*) AS n_rows,
         count(v) FILTER (WHERE isfinite(v)) AS n_values,
         count(*) FILTER (WHERE v IS NULL) AS n_null,
         count(*) FILTER (WHERE isnan(v)) AS n_nan,
         count(*) FILTER (WHERE v = CAST('inf' AS DOUBLE)) AS n_pos_inf,
         count(*) FILTER (WHERE v = CAST('-inf' AS DOUBLE)) AS n_neg_inf,
         stddev_pop(v) FILTER (WHERE isfinite(v)) AS stddev_pop,
         stddev_samp(v) FILTER (WHERE isfinite(v)) AS stddev_samp,
         stddev_samp(CASE WHEN isfinite(v) THEN v ELSE 0 END) AS scale,
         sum(CASE WHEN isfinite(v) THEN v ELSE 0 END) AS sum_after
  FROM u GROUP BY column_name
)
"""

RECORD_COUNT_SQL = "SELECT count(*) AS n_input, count(*) AS n_processed FROM flow_records"

FEATURE_STDDEV_SQL = STATISTICS_CTE + "SELECT column_name, n_values, stddev_pop, stddev_samp FROM st"

DROP_CONSTANT_COLUMNS_SQL = (
    STATISTICS_CTE + "SELECT column_name, stddev_pop, coalesce(stddev_pop = 0, true) AS dropped FROM st"
)

FEATURE_QUALITY_PROFILE_SQL = (
    STATISTICS_CTE
    + "SELECT column_name, n_null, n_nan, n_pos_inf, n_neg_inf, coalesce(stddev_pop = 0, true) AS constant FROM st"
)

FILL_MISSING_SQL = (
    STATISTICS_CTE + "SELECT column_name, n_rows, n_rows - n_values AS n_filled, sum_after FROM st WHERE stddev_pop > 0"
)

FIT_SCALES_SQL = (
    STATISTICS_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY o.ord) - 1 AS INTEGER) AS position, st.column_name AS feature,
       st.scale AS stddev
FROM st JOIN o USING (column_name) WHERE st.stddev_pop > 0
"""
)

FILTER_LABELS_SQL = """
SELECT flow_uid, label FROM flow_records WHERE label IN ('Benign', 'Portscan', 'DDoS-LOIC-HTTP')
"""

PRESET_SELECTION_SQL = """
SELECT record_no, label,
       coalesce(CAST(flow_duration AS DOUBLE), 0) AS flow_duration,
       coalesce(CAST(destination_port AS DOUBLE), 0) AS destination_port,
       coalesce(CAST(total_fwd_packets AS DOUBLE), 0) AS total_fwd_packets
FROM legacy_flows WHERE label IN ('ATTACK', 'BENIGN')
"""


# Measured quantities come as 32-bit int or double; wider integers are identifiers and header sizes.
DEFAULT_FEATURE_TYPES = ("int", "double")

_TYPE_NAMES: dict[str, tuple[type, ...]] = {
    "int": (IntegerType,),
    "bigint": (LongType,),
    "double": (DoubleType,),
    "float": (FloatType,),
    "smallint": (ShortType,),
    "tinyint": (ByteType,),
    "decimal": (DecimalType,),
    "numeric": (NumericType,),
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized form; fail when two collide."""
    return df.toDF(*normalized_names(df.columns))


def column_mapping(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, position, raw_name, normalized_name) for each column.

    Fails, naming both columns, when two raw names normalize alike.
    """
    normalized = normalized_names(df.columns)
    spark = df.sparkSession
    rows = [(table_name, i, raw, norm) for i, (raw, norm) in enumerate(zip(df.columns, normalized))]
    return spark.createDataFrame(
        rows, "table_name string, position int, raw_name string, normalized_name string"
    )


def require_label(df: DataFrame, label: str = LABEL) -> str:
    """The raw name of the label column, matched ignoring case and padding."""
    return find_label_column(df.columns, label)


def label_column_report(df: DataFrame, table_name: str, label: str = LABEL) -> DataFrame:
    """One row: table_name, label_column, n_rows and n_null_label.

    Raises ``ValueError`` when the table has no label column.
    """
    raw = require_label(df, label)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(f"`{raw}`").isNull()).alias("n_null_label"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(raw).alias("label_column"),
        "n_rows",
        "n_null_label",
    )


def _accepts(dtype: DataType, feature_types: tuple[str, ...]) -> bool:
    return any(isinstance(dtype, _TYPE_NAMES[t]) for t in feature_types)


def numeric_features(
    df: DataFrame,
    label: str = LABEL,
    feature_types: tuple[str, ...] = DEFAULT_FEATURE_TYPES,
    exclude: tuple[str, ...] = (),
) -> list[tuple[str, DataType]]:
    """(name, type) of each candidate feature, in schema order.

    A candidate has one of ``feature_types`` and is neither the label nor
    excluded (id columns, say).
    """
    return [
        (f.name, f.dataType)
        for f in df.schema.fields
        if f.name != label and f.name not in exclude and _accepts(f.dataType, feature_types)
    ]


def select_numeric_features(
    df: DataFrame,
    label: str = LABEL,
    feature_types: tuple[str, ...] = DEFAULT_FEATURE_TYPES,
    id_col: str | None = None,
) -> DataFrame:
    """Keep the label, the optional id column and the numeric features."""
    feats = numeric_features(df, label, feature_types, exclude=(id_col,) if id_col else ())
    keep = [label] + ([id_col] if id_col else []) + [n for n, _ in feats]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def feature_schema_report(
    df: DataFrame, table_name: str, label: str = LABEL, feature_types: tuple[str, ...] = DEFAULT_FEATURE_TYPES
) -> DataFrame:
    """(table_name, position, column_name, data_type) of the label and features.

    The label is position 0; features follow in schema order.  The result
    depends only on the schema.
    """
    normalized = normalize_columns(df)
    types = {f.name: f.dataType for f in normalized.schema.fields}
    if label not in types:
        raise ValueError(f"the label column is missing from {table_name}")
    feats = numeric_features(normalized, label, feature_types)
    rows = [(table_name, 0, label, types[label].simpleString())]
    rows += [(table_name, i + 1, n, t.simpleString()) for i, (n, t) in enumerate(feats)]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )


def feature_statistics(df: DataFrame, features: list[tuple[str, DataType]], faults: bool = True) -> DataFrame:
    """Per-feature statistics from one aggregation pass over the flows.

    One row per feature, in schema order: position, column_name, n_rows,
    n_values (finite, non-NULL), n_null, n_nan, n_pos_inf, n_neg_inf,
    stddev_pop and stddev_samp over the finite values, scale (the sample
    stddev after missing values become 0), n_filled (values that cleaning
    replaces) and sum_after (the column's sum after filling).  With
    ``faults=False`` the NULL/NaN/Infinity counts are left NULL.
    """
    aggs = ["count(1) AS n_rows"]
    for i, (name, dtype) in enumerate(features):
        raw = quoted(name)
        finite = finite_sql(name, dtype)
        clean = filled_sql(name, dtype)
        # stddev_pop follows from stddev_samp and the count, so one moment
        # aggregate per column serves both.
        aggs += [
            f"count({finite}) AS v{i}",
            f"stddev_samp({finite}) AS s{i}",
            f"stddev_samp({clean}) AS c{i}",
            f"sum({clean}) AS t{i}",
        ]
        if faults and is_floating(dtype):
            aggs += [
                f"count_if({raw} IS NULL) AS n{i}",
                f"count_if(isnan({raw})) AS a{i}",
                f"count_if({raw} = double('inf')) AS i{i}",
                f"count_if({raw} = double('-inf')) AS j{i}",
            ]
        elif faults:
            aggs += [f"count_if({raw} IS NULL) AS n{i}", f"0L AS a{i}", f"0L AS i{i}", f"0L AS j{i}"]
    wide = df.agg(*[F.expr(a) for a in aggs])

    def fault(prefix: str, i: int) -> str:
        return f"{prefix}{i}" if faults else "CAST(NULL AS BIGINT)"

    def pop(i: int) -> str:
        return f"CASE WHEN v{i} = 1 THEN 0D WHEN v{i} > 1 THEN s{i} * sqrt((v{i} - 1) / v{i}) END"

    cells = ", ".join(
        f"{i}, '{name.replace(chr(39), chr(39) * 2)}', v{i}, {fault('n', i)}, {fault('a', i)}, {fault('i', i)}, "
        f"{fault('j', i)}, {pop(i)}, s{i}, c{i}, n_rows - v{i}, t{i}"
        for i, (name, _) in enumerate(features)
    )
    stacked = (
        f"stack({len(features)}, {cells}) AS (position, column_name, n_values, n_null, n_nan, n_pos_inf, "
        "n_neg_inf, stddev_pop, stddev_samp, scale, n_filled, sum_after)"
    )
    return wide.selectExpr("n_rows", stacked).select(
        F.col("position").cast("int").alias("position"), "column_name", "n_rows", "n_values", "n_null", "n_nan",
        "n_pos_inf", "n_neg_inf", "stddev_pop", "stddev_samp", "scale", "n_filled", "sum_after",
    )



def record_count(df: DataFrame) -> DataFrame:
    """One row, n_rows: the rows of ``df`` (after sampling, or after cleaning: the same)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def feature_stddev(df: DataFrame, features: list[tuple[str, DataType]]) -> DataFrame:
    """(column_name, n_values, stddev_pop, stddev_samp) of every feature, in one pass."""
    return feature_statistics(df, features, faults=False).select("column_name", "n_values", "stddev_pop", "stddev_samp")


def is_constant(stddev_pop: float | None) -> bool:
    """A feature is constant when its population stddev is 0 or undefined."""
    return stddev_pop is None or stddev_pop != stddev_pop or stddev_pop == 0.0


@dataclass(frozen=True)
class CleaningPlan:
    """What cleaning does to one flow table, decided from one statistics pass.

    ``kept`` lists the non-constant features in schema order; ``scales``
    maps each kept feature to the sample stddev of its filled values over
    all rows, the divisor used for scaling.
    """

    label: str
    candidates: tuple[tuple[str, DataType], ...]
    kept: tuple[str, ...]
    dropped: tuple[str, ...]
    scales: dict[str, float] = field(default_factory=dict)
    n_rows: int = 0

    def types(self) -> dict[str, DataType]:
        return dict(self.candidates)

    def filled_columns(self, names: tuple[str, ...] | list[str] | None = None) -> list[Column]:
        """The named features (default: kept ones), cleaned, as double columns."""
        types = self.types()
        return [filled(n, types[n]).alias(n) for n in (names if names is not None else self.kept)]

    def scaled_array(self) -> Column:
        """array<double> of the kept features divided by their scales (0 for a 0 scale)."""
        types = self.types()
        items = []
        for n in self.kept:
            s = self.scales.get(n) or 0.0
            items.append(f"{filled_sql(n, types[n])} / {float(s)!r}D" if s > 0 else "0D")
        return F.expr(f"array({', '.join(items)})") if items else F.array().cast("array<double>")

    def filled_array(self) -> Column:
        """array<double> of the kept features after cleaning, in schema order."""
        types = self.types()
        items = [filled_sql(n, types[n]) for n in self.kept]
        return F.expr(f"array({', '.join(items)})") if items else F.array().cast("array<double>")


def fit_cleaning(
    df: DataFrame,
    label: str = LABEL,
    feature_types: tuple[str, ...] = DEFAULT_FEATURE_TYPES,
    exclude: tuple[str, ...] = (),
) -> CleaningPlan:
    """Decide the kept features and their scales from one pass over ``df``.

    NaN and +/-Infinity count as missing.  Constant features (population
    stddev of the finite values 0 or undefined) are decided before filling,
    so a column of zeros and NULLs is dropped.
    """
    feats = numeric_features(df, label, feature_types, exclude)
    if not feats:
        return CleaningPlan(label, (), (), (), {}, int(df.count()))
    stats = feature_statistics(df, feats, faults=False).collect()
    kept, dropped, scales, n_rows = [], [], {}, 0
    for r in stats:
        n_rows = r["n_rows"]
        if is_constant(r["stddev_pop"]):
            dropped.append(r["column_name"])
        else:
            kept.append(r["column_name"])
            scales[r["column_name"]] = float(r["scale"] or 0.0)
    return CleaningPlan(label, tuple(feats), tuple(kept), tuple(dropped), scales, int(n_rows))


def drop_constant_columns(df: DataFrame, plan: CleaningPlan) -> DataFrame:
    """``df`` without the features the plan found constant."""
    return df.drop(*plan.dropped)


def fill_missing(df: DataFrame, plan: CleaningPlan, value: float = 0.0) -> DataFrame:
    """Replace NULL, NaN and +/-Infinity in the kept features; never drop a row."""
    types = plan.types()
    out = df
    for n in plan.kept:
        out = out.withColumn(n, F.coalesce(finite_or_null(n, types[n]), F.lit(float(value))))
    return out


def clean_flows(df: DataFrame, plan: CleaningPlan, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The label, the ``keep`` columns and the kept features, cleaned, in one projection."""
    return df.select(
        F.col(f"`{plan.label}`").alias(plan.label), *[F.col(f"`{c}`") for c in keep], *plan.filled_columns()
    )


def filter_labels(df: DataFrame, labels: list[str], label: str = LABEL) -> DataFrame:
    """Keep rows whose label equals one of ``labels`` exactly; NULL never matches.

    An ``IN`` list of literals is pushed to the Parquet scan and prunes
    label partitions.
    """
    return df.where(F.col(label).isin(list(labels)))


# The fixed selection for binary-labelled captures: three features, two labels.
PRESET_FEATURES = ("flow_duration", "destination_port", "total_fwd_packets")
PRESET_LABELS = ("ATTACK", "BENIGN")


def preset_selection(
    df: DataFrame,
    features: tuple[str, ...] = PRESET_FEATURES,
    labels: tuple[str, ...] = PRESET_LABELS,
    keep: tuple[str, ...] = (),
    label: str = LABEL,
) -> DataFrame:
    """Rows of the preset labels with the preset features, cleaned, as double.

    Preset features absent from the table are skipped silently.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [f for f in features if f in types]
    return filter_labels(df, list(labels), label).select(
        *[F.col(f"`{c}`") for c in keep],
        F.col(label),
        *[filled(f, types[f]).alias(f) for f in present],
    )


__all__ = [
    "LABEL", "DEFAULT_FEATURE_TYPES", "CleaningPlan", "normalize_columns", "column_mapping",
    "require_label", "label_column_report", "numeric_features", "select_numeric_features",
    "feature_schema_report", "feature_statistics", "is_constant", "fit_cleaning",
    "drop_constant_columns", "fill_missing", "clean_flows", "filter_labels",
    "PRESET_FEATURES", "PRESET_LABELS", "preset_selection", "normalize_name", "record_count", "feature_stddev",
]
