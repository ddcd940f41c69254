"""Flow exports of different layout brought into one collection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from flowprofiler.operators.features import feature_vector, fit_label_tree
from flowprofiler.operators.joins import join_small
from flowprofiler.operators.labels import strip_ws
from flowprofiler.operators.prepare import numeric_features
from flowprofiler.operators.sampling import training_draw

# Columns of the merged collection that both exports have, in order.
SHARED_COLUMNS = (
    "flow_id", "timestamp", "src_ip", "src_port", "dst_ip", "destination_port", "protocol", "flow_duration",
    "total_fwd_packets", "total_backward_packets", "fwd_packets_length_total", "bwd_packets_length_total",
    "fwd_packet_length_max", "flow_bytes_s", "flow_packets_s", "flow_iat_mean", "fwd_header_length",
    "init_fwd_win_bytes", "label",
)

# What the older export calls some of them.
LEGACY_NAMES = {
    "src_ip": "source_ip",
    "src_port": "source_port",
    "dst_ip": "destination_ip",
    "fwd_packets_length_total": "total_length_of_fwd_packets",
    "bwd_packets_length_total": "total_length_of_bwd_packets",
    "init_fwd_win_bytes": "init_win_bytes_forward",
}

MERGED_CAPTURES_SQL = """
WITH merged AS (
  SELECT DISTINCT 'flow_records' AS capture, flow_uid AS source_id, flow_id, timestamp, src_ip, src_port, dst_ip,
         destination_port, protocol, flow_duration, total_fwd_packets, total_backward_packets,
         fwd_packets_length_total, bwd_packets_length_total, fwd_packet_length_max, flow_bytes_s, flow_packets_s,
         flow_iat_mean, fwd_header_length, init_fwd_win_bytes, trim(label) AS label
  FROM flow_records
  UNION ALL
  SELECT 'legacy_flows', record_no, flow_id, try_strptime(timestamp, '%d/%m/%Y %H:%M:%S'), source_ip, source_port,
         destination_ip, destination_port, protocol, flow_duration, total_fwd_packets, total_backward_packets,
         total_length_of_fwd_packets, total_length_of_bwd_packets, fwd_packet_length_max, flow_bytes_s,
         flow_packets_s, flow_iat_mean, fwd_header_length, init_win_bytes_forward, trim(label)
  FROM legacy_flows WHERE try_strptime(timestamp, '%d/%m/%Y %H:%M:%S') IS NOT NULL
), spellings AS (
  SELECT label, row_number() OVER (PARTITION BY lower(label) ORDER BY count(*) DESC, label) AS place
  FROM merged WHERE label IS NOT NULL GROUP BY label
)
SELECT m.* REPLACE (s.label AS label)
FROM merged m LEFT JOIN spellings s ON lower(m.label) = lower(s.label) AND s.place = 1
"""


def distinct_flows(flows: DataFrame, key: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """``key`` and ``columns``, one row for each key.

    Of rows that differ under one key, the smallest by ``columns`` in order is
    taken, so the choice does not depend on the order of rows.
    """
    return flows.groupBy(key).agg(F.min(F.struct(*columns)).alias("_row")).select(key, "_row.*")


def legacy_time(text: Column) -> Column:
    """The UTC time of a day/month/year hour:minute:second text, or NULL if it has another form or names no real time."""
    form = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])\z"
    day, month, year, hour, minute, second = (F.regexp_extract(text, form, i).try_cast("int") for i in range(1, 7))
    return F.try_make_timestamp(year, month, day, hour, minute, second.cast("decimal(16,6)"), F.lit("UTC"))


def flow_layout(flows: DataFrame) -> DataFrame:
    """Flows of the current export in the merged layout, each ``flow_uid`` once."""
    # With the label first, ``label_spellings`` can repeat the choice of rows from two columns.
    once = distinct_flows(flows, "flow_uid", ["label", *SHARED_COLUMNS[:-1]])
    return once.select(F.lit("flow_records").alias("capture"), F.col("flow_uid").alias("source_id"), *SHARED_COLUMNS)


def legacy_layout(legacy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flows of the older export in the merged layout, and its rows whose timestamp cannot be read, unchanged."""
    time = legacy_time(F.col("timestamp"))
    columns = [time.alias(c) if c == "timestamp" else F.col(LEGACY_NAMES.get(c, c)).alias(c) for c in SHARED_COLUMNS]
    readable = legacy.where(time.isNotNull())
    merged = readable.select(F.lit("legacy_flows").alias("capture"), F.col("record_no").alias("source_id"), *columns)
    return merged, legacy.where(time.isNull())


def label_spellings(labels: DataFrame) -> DataFrame:
    """(folded, spelling): the most frequent spelling of each label, case and surrounding white space aside.

    ``labels`` has one row for each flow.  Ties go to the first spelling in code-point order.
    """
    counts = labels.select(strip_ws(F.col("label")).alias("label")).where("label IS NOT NULL").groupBy("label").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("rank"), F.col("label").alias("spelling")))
    return counts.groupBy(F.lower("label").alias("folded")).agg(best.alias("best")).select("folded", "best.spelling")


def merge_captures(flows: DataFrame, legacy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both exports as one collection, and the older export's rows that were set aside.

    ``capture`` and ``source_id`` tell where a flow comes from.  Labels that differ
    only by case or surrounding white space get one spelling; NULL stays NULL.
    Finding the spellings reads only keys and labels.
    """
    older, unreadable = legacy_layout(legacy)
    labels = distinct_flows(flows, "flow_uid", ["label"]).select("label").unionByName(older.select("label"))
    merged = flow_layout(flows).unionByName(older).withColumn("folded", F.lower(strip_ws(F.col("label"))))
    named = join_small(merged, label_spellings(labels), "folded", "left")
    return named.select("capture", "source_id", *SHARED_COLUMNS[:-1], F.col("spelling").alias("label")), unreadable


def cross_capture_detection(merged: DataFrame) -> DataFrame:
    """How an attack detector trained on each capture judges the flows of every capture.

    One decision tree for each capture learns to tell attacks from other flows on a
    sample of its labelled flows.  Returns flow counts by ``trained_on``, ``tested_on``,
    ``trained`` (in the tree's own sample), ``is_attack`` and ``predicted_attack``.
    A capture whose sample is empty trains nothing.
    """
    features = numeric_features(merged)
    flows = merged.where("label IS NOT NULL").withColumn("is_attack", ~F.lower("label").contains("benign"))
    names = sorted(r["capture"] for r in flows.select("capture").distinct().collect())
    results = [_detection_from(flows, name, features) for name in names]
    results = [r for r in results if r is not None]
    if not results:
        return merged.sparkSession.createDataFrame(
            [], "trained_on string, tested_on string, trained boolean, is_attack boolean, predicted_attack boolean, n_flows bigint"
        )
    return reduce(DataFrame.unionByName, results)


def _detection_from(flows: DataFrame, capture: str, features: list[tuple[str, DataType]]) -> DataFrame | None:
    """The counts of one capture's detector, or None if its sample is empty."""
    own = F.col("capture") == capture
    answers = flows.where(own).withColumn("label", F.col("is_attack").cast("string"))
    tree, classes = fit_label_tree(answers, features, key="source_id")
    if not classes:
        return None
    trained = own & (training_draw(42, "source_id") < 0.1)
    judged = flows.select("capture", trained.alias("trained"), "is_attack", feature_vector(features))
    predicted = F.lit(classes[0] == "true")
    if tree is not None:
        judged = tree.transform(judged)
        predicted = F.col("prediction") == float(classes.index("true"))
    return judged.groupBy(
        F.lit(capture).alias("trained_on"), F.col("capture").alias("tested_on"), "trained", "is_attack", predicted.alias("predicted_attack")
    ).agg(F.count("*").alias("n_flows"))
