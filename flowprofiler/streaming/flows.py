"""Structured Streaming jobs over flow files as they arrive.

Every job reads Parquet flow files from a folder with a declared schema,
keeps its progress (and any aggregation state) in a checkpoint folder, and
can be stopped and started again: files already committed are never read
twice and new files are picked up where the last run ended.

``run_until_caught_up`` drives a job over the files present now
(``availableNow``); a long-running deployment would use a processing-time
trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flowprofiler.functions.expressions import filled_sql, finite_sql
from flowprofiler.functions.names import normalized_names
from flowprofiler.operators import signatures as sig
from flowprofiler.operators.prepare import DEFAULT_FEATURE_TYPES, CleaningPlan, numeric_features
from flowprofiler.sources.writers import mark_empty, restore_empty, snapshot_numbers


def flow_stream(
    spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of flow rows from Parquet files arriving under ``source``.

    Files are taken in arrival (modification-time) order; ``files_per_batch``
    bounds the size of a micro-batch.  Names are normalized.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(source)
    return raw.toDF(*normalized_names(raw.columns))


def run_until_caught_up(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` on the files present now and wait until they are all committed."""
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _publish_each_batch(root: str):
    """A foreachBatch sink that adds the batch as a snapshot of its own below ``root``.

    Used with complete output mode, where every batch is the whole result, one
    small row for each group.  Readers take the last complete snapshot
    (``writers.latest_snapshot``), so a write that fails half-way hides
    nothing.  A replayed batch keeps the snapshot it has completed before.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id not in snapshot_numbers(batch.sparkSession, root):
            batch.coalesce(1).write.mode("overwrite").parquet(f"{root}/snapshot-{epoch_id:08d}")

    return write


# --- ingest ---------------------------------------------------------------------------


def cleaned_stream(flows: DataFrame, feature_types: tuple[str, ...] = DEFAULT_FEATURE_TYPES) -> DataFrame:
    """Each row with its features' NULL, NaN and +/-Infinity set to 0.

    Features are the int and double columns other than the label (decided
    from the schema, since a stream has no full-table statistics).  The
    row's ``filled_values`` counts the values replaced.  The label is kept
    as it arrived, and ``label_is_empty`` marks an empty one.
    """
    feats = numeric_features(flows, "label", feature_types)
    names = {n for n, _ in feats}
    missing = " + ".join(f"CASE WHEN {finite_sql(n, t)} IS NULL THEN 1 ELSE 0 END" for n, t in feats) or "0"
    cols = [
        F.expr(filled_sql(c, dict(feats)[c])).alias(c) if c in names else F.col(f"`{c}`")
        for c in flows.columns
    ]
    return mark_empty(flows.select(*cols, F.expr(missing).cast("int").alias("filled_values")))


def ingest_flows(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append cleaned arriving flows to a Parquet table partitioned by label.

    The file sink commits each micro-batch atomically through its metadata
    log, so a restart neither loses nor duplicates rows; readers of the
    table see committed batches only.
    """
    stream = cleaned_stream(flow_stream(spark, source, schema, files_per_batch))
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("label")
        .outputMode("append")
    )
    return run_until_caught_up(writer, table)


def ingested_summary(spark: SparkSession, table: str, source_schema: StructType) -> DataFrame:
    """(label, n_rows, n_filled) over a table written by :func:`ingest_flows`."""
    empty = spark.createDataFrame([], source_schema)
    schema = stored_schema(cleaned_stream(empty.toDF(*normalized_names(empty.columns))))
    stored = restore_empty(spark.read.schema(schema).parquet(table))
    return stored.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("filled_values").cast("bigint").alias("n_filled")
    )


def stored_schema(stream: DataFrame, partition_col: str = "label") -> StructType:
    """Schema of a table written from ``stream`` partitioned by ``partition_col`` (moved last)."""
    fields = [f for f in stream.schema.fields if f.name != partition_col]
    fields += [f for f in stream.schema.fields if f.name == partition_col]
    return StructType(fields)


# --- running counts ------------------------------------------------------------------------


def label_counts(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Running flow counts per exact label (NULL its own group).

    The counts live in the checkpointed state store; every micro-batch adds the
    complete count table as a snapshot below ``table``.
    """
    counts = flow_stream(spark, source, schema, files_per_batch).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_each_batch(table))
    )
    return run_until_caught_up(writer)


# --- scoring against stored profiles ---------------------------------------------------


def assigned_stream(flows: DataFrame, plan: CleaningPlan, catalogue) -> DataFrame:
    """Each arriving flow of a catalogue label with its nearest profile and distance.

    Scales come from ``plan`` (fitted on a full table beforehand);
    ``catalogue`` is the static table of ``signatures.profiles_by_label``.
    """
    scaled = flows.select("flow_uid", "label", plan.scaled_array().alias("scaled"))
    return sig.score_against_catalogue(scaled, catalogue).select(
        "flow_uid", "label", "profile_id", "distance"
    )


def assign_profiles(
    spark: SparkSession,
    source: str,
    schema: StructType,
    plan: CleaningPlan,
    catalogue,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append (flow_uid, label, profile_id, distance) of arriving flows to ``table``."""
    stream = assigned_stream(flow_stream(spark, source, schema, files_per_batch), plan, catalogue)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return run_until_caught_up(writer, table)


def profile_counts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    plan: CleaningPlan,
    catalogue,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Running (label, profile_id, n_rows, max_distance) of arriving flows, in checkpointed state.

    Every micro-batch adds the complete table as a snapshot below ``table``.
    """
    stream = assigned_stream(flow_stream(spark, source, schema, files_per_batch), plan, catalogue)
    counts = stream.groupBy("label", "profile_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("distance").alias("max_distance")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_each_batch(table))
    )
    return run_until_caught_up(writer)


# --- event-time volume ------------------------------------------------------------------------


def _window_partials(path: str, minutes: int, merge_every: int):
    """foreachBatch sink: per-batch (window, label) partial sums, one folder per batch id.

    A replayed batch overwrites its own folder, so each batch counts once.
    Late records simply add to their window's partial sums; nothing is
    dropped, and no state grows with the number of open windows.  After every
    ``merge_every`` batches a snapshot adds up all that came before, so that a
    reader opens one snapshot and the few batches since.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        partial = batch.groupBy(F.window("timestamp", f"{minutes} minutes").start.alias("window_start"), "label").agg(
            F.count(F.lit(1)).alias("n_flows"),
            F.sum(
                F.coalesce(F.col("fwd_packets_length_total"), F.lit(0.0))
                + F.coalesce(F.col("bwd_packets_length_total"), F.lit(0.0))
            ).alias("n_bytes"),
        )
        era = epoch_id // merge_every
        partial.write.mode("overwrite").parquet(f"{path}/batches-{era:08d}/batch_id={epoch_id}")
        spark = batch.sparkSession
        if era and era not in snapshot_numbers(spark, path):
            _volume_since(spark, path, era - 1).write.mode("overwrite").parquet(f"{path}/snapshot-{era:08d}")

    return write


def _volume_since(spark: SparkSession, path: str, era: int) -> DataFrame:
    """Sums over snapshot ``era`` and the batches written after it."""
    columns = "window_start timestamp, label string, n_flows bigint, n_bytes double"
    folders = [f"{path}/batches-{era:08d}/*"] + ([f"{path}/snapshot-{era:08d}"] if era else [])
    return spark.read.schema(columns).parquet(*folders).groupBy("window_start", "label").agg(
        F.sum("n_flows").cast("bigint").alias("n_flows"), F.sum("n_bytes").alias("n_bytes")
    )


def windowed_label_volume(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    minutes: int = 10,
    files_per_batch: int | None = None,
    merge_every: int = 100,
) -> StreamingQuery:
    """Per tumbling event-time window of flow start and label: flows and bytes.

    Windows are aligned to the epoch, hence to the hour.  Records arriving
    hours or days late still count in their window.
    """
    stream = flow_stream(spark, source, schema, files_per_batch)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _window_partials(table, minutes, merge_every)
    )
    return run_until_caught_up(writer)


def window_volume_result(spark: SparkSession, table: str) -> DataFrame:
    """(window_start, label, n_flows, n_bytes) summed over all batches so far."""
    return _volume_since(spark, table, max(snapshot_numbers(spark, table), default=0))


# --- delivery ------------------------------------------------------------------------------------


def files_by_batch(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(path, batch_id) of every source file a stream has taken, from the progress log in its checkpoint."""
    log = spark.read.text(f"{checkpoint}/sources/0/[0-9]*").where(F.col("value").startswith("{"))
    entry = F.from_json("value", "path string, batchId bigint")
    return log.select(entry["path"].alias("path"), entry["batchId"].alias("batch_id")).distinct()


def delivery_audit(arrived: DataFrame, stored: DataFrame, batches: DataFrame, file: str) -> DataFrame:
    """(file, batch_id, n_arrived, n_stored, n_batch): was every file's every row stored exactly once?

    ``arrived`` and ``stored`` are rows before and after ingest, each with the
    column ``file`` that tells the file it came in; ``batches`` has ``file`` and
    the ``batch_id`` that took it.  ``n_batch`` sums ``n_stored`` over a batch.
    A NULL is a file like any other.
    """
    sides = arrived.select(file, F.lit(1).alias("a"), F.lit(0).alias("s")).unionByName(
        stored.select(file, F.lit(0).alias("a"), F.lit(1).alias("s"))
    )
    counts = sides.groupBy(file).agg(F.sum("a").alias("n_arrived"), F.sum("s").alias("n_stored"))
    took = batches.withColumnRenamed(file, "_file")
    found = counts.join(took, F.col(file).eqNullSafe(F.col("_file")), "left").drop("_file")
    per_batch = F.sum("n_stored").over(Window.partitionBy("batch_id"))  # one row a file
    return found.select(file, "batch_id", "n_arrived", "n_stored", per_batch.alias("n_batch"))
