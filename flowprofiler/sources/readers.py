"""Flow readers: Parquet, CSV with inferred types, and format-explicit loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowprofiler.functions.names import normalized_names

FORMATS = ("csv", "parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet flow export; filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a CSV export with a header row.

    Without a schema, column types are inferred from all values (an extra
    pass over the file); give a schema for large inputs.  'NaN' and
    'Infinity' read as doubles, empty fields as NULL.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def load_flows(
    spark: SparkSession, path: str, format: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """Load flows in the given format and normalize the column names.

    The format is an argument and never guessed from the file suffix.
    """
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {format!r}")
    df = read_csv(spark, path, schema) if format == "csv" else read_parquet(spark, path)
    return df.toDF(*normalized_names(df.columns))


def schema_report(df: DataFrame, count_nulls: bool = True) -> DataFrame:
    """One row per column: position, column_name, data_type, n_rows and n_null.

    The counts come from one aggregation pass; NaN is not NULL.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if count_nulls:
        aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                (F.col(f"_n{i}") if count_nulls else F.lit(None).cast("bigint")).alias("n_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select("n_rows", F.inline(rows)).select(
        "position", "column_name", "data_type", "n_rows", "n_null"
    )


def csv_schema_report(spark: SparkSession, path: str) -> DataFrame:
    """(position, column_name, data_type, n_rows) of a CSV export, types inferred from all rows."""
    df = read_csv(spark, path)
    return schema_report(df, count_nulls=False).select("position", "column_name", "data_type", "n_rows")


def column_profile(df: DataFrame, format: str) -> DataFrame:
    """(format, column_name, n_rows, n_non_null) for every column, from one aggregation pass.

    NaN counts as a value; only NULL (an empty CSV field) does not.
    """
    fields = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(fields)],
    )
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("n_non_null")) for i, c in enumerate(fields)]
    )
    return wide.select(F.lit(format).alias("format"), F.col("_rows").alias("n_rows"), F.inline(rows)).select(
        "format", "column_name", "n_rows", "n_non_null"
    )
