"""Writers: result tables and label-partitioned flow tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowprofiler.functions.names import normalized_names
from flowprofiler.sources.readers import load_flows


def write_table(
    df: DataFrame, path: str, small: bool = False, partition_by: str | None = None, compact: bool = True
) -> None:
    """Write Parquet to ``path``, replacing earlier output.

    ``small`` tables (bounded by features, labels or profiles) go to one
    file, by a task that only writes.  ``partition_by`` splits a large table
    into one folder per value.  Rows are first rebalanced by that value -- one
    shuffle, after which adaptive execution splits a value holding most rows
    into several tasks and merges small ones -- for few, evenly sized files.
    Without ``compact`` there is no shuffle, and each task writes a file for
    every value it holds.
    """
    out = df.repartition(1) if small else df
    if compact and partition_by:
        out = out.hint("rebalance", partition_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_table` with its original schema.

    Passing the schema keeps partition values as strings (no type
    inference), so a label such as '0' or 'NaN' comes back unchanged.
    """
    return spark.read.schema(schema).parquet(path)


def mark_empty(df: DataFrame, column: str = "label") -> DataFrame:
    """Add ``<column>_is_empty``, which tells empty strings from NULL in a table partitioned by ``column``.

    A partition folder cannot hold an empty value, so both are stored in the same one.
    """
    return df.withColumn(f"{column}_is_empty", F.col(column).eqNullSafe(F.lit("")))


def restore_empty(stored: DataFrame, column: str = "label") -> DataFrame:
    """Undo :func:`mark_empty` on rows read from the stored table."""
    flag = f"{column}_is_empty"
    return stored.withColumn(column, F.when(F.col(flag), F.lit("")).otherwise(F.col(column))).drop(flag)


def ingest_flows(
    spark: SparkSession,
    source: str,
    out: str,
    format: str = "parquet",
    schema: StructType | None = None,
    compact: bool = True,
) -> DataFrame:
    """Load a flow export, normalize names, require a label, store it partitioned by label.

    Fails before writing anything when names collide or no column is named
    'label' after normalization.  Values are kept as read; ``label_is_empty``
    marks rows whose label is an empty string.  Returns (label, n_rows) counted
    from the stored table, NULL label as its own row.
    """
    raw = load_flows(spark, source, format=format, schema=schema)
    normalized = raw.toDF(*normalized_names(raw.columns))
    if "label" not in normalized.columns:
        raise ValueError(f"the label column is missing from {source}")
    marked = mark_empty(normalized.withColumn("label", F.col("label").cast("string")))
    write_table(marked, out, partition_by="label", compact=compact)
    stored = restore_empty(read_partitioned(spark, out, _label_last(marked.schema)))
    return stored.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))


def _label_last(schema: StructType) -> StructType:
    """The schema as a label-partitioned table reads back: label moved to the end."""
    fields = [f for f in schema.fields if f.name != "label"] + [f for f in schema.fields if f.name == "label"]
    return StructType(fields)


def publish_snapshot(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next snapshot below ``root`` and return a read of it.

    Earlier snapshots stay as they are, so a run that fails leaves the last
    complete one in force for :func:`latest_snapshot`.
    """
    number = 1 + max(snapshot_numbers(df.sparkSession, root, "*"), default=0)
    df.write.mode("error").parquet(f"{root}/snapshot-{number:08d}")
    return latest_snapshot(df.sparkSession, root)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot below ``root``."""
    return spark.read.parquet(f"{root}/snapshot-{max(snapshot_numbers(spark, root)):08d}")


def snapshot_numbers(spark: SparkSession, root: str, pattern: str = "*/_SUCCESS") -> list[int]:
    """Numbers of the snapshot folders for which ``pattern`` finds something; by default, of the complete ones."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{root}/snapshot-{pattern}")
    found = path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(path) or []
    return [int(re.search(r"/snapshot-(\d+)", status.getPath().toString())[1]) for status in found]
