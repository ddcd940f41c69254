"""Flows seen over time: spells of activity, attack episodes, and what hosts did just before.

One host or attack can make up a large part of all flows.  So nothing here sorts
all flows of a host in one task: flows are first summed up in slots of time, and
only the few sums of each slot are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowprofiler.functions.expressions import filled
from flowprofiler.operators.captures import distinct_flows
from flowprofiler.sources.storage import stored

SECOND = 1_000_000  # times are in microseconds
SLICE = 300 * SECOND  # a host's flows in one slice of this length are put in order together
LOTS = 4096  # slices are dealt into so many lots, each with one running sum

ATTACK_EPISODES_SQL = """
WITH flows AS (
  SELECT DISTINCT flow_uid, dst_ip, src_ip, label, timestamp AS t,
         timestamp + to_microseconds(greatest(coalesce(flow_duration, 0), 0)) AS e,
         CASE WHEN isfinite(fwd_packets_length_total) THEN fwd_packets_length_total ELSE 0 END
         + CASE WHEN isfinite(bwd_packets_length_total) THEN bwd_packets_length_total ELSE 0 END AS bytes
  FROM flow_records WHERE label NOT ILIKE '%benign%'
), earlier AS (
  SELECT *, max(e) OVER (PARTITION BY dst_ip, label ORDER BY t, flow_uid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM flows
), numbered AS (
  SELECT *, count(*) FILTER (WHERE latest IS NULL OR t > latest + INTERVAL 10 MINUTE)
            OVER (PARTITION BY dst_ip, label ORDER BY t, flow_uid ROWS UNBOUNDED PRECEDING) AS episode
  FROM earlier
)
SELECT dst_ip, label, min(t) AS started_at, max(e) AS ended_at, count(*) AS n_flows,
       count(DISTINCT src_ip) AS n_sources, sum(bytes) AS n_bytes
FROM numbered GROUP BY dst_ip, label, episode
"""

HOST_CONTEXT_SQL = """
WITH flows AS (SELECT DISTINCT flow_uid, timestamp AS t, src_ip, dst_ip, destination_port FROM flow_records),
target AS (
  SELECT a.flow_uid, count(*) AS flows_to_host, count(DISTINCT b.src_ip) AS sources_to_host
  FROM flows a JOIN flows b ON a.dst_ip = b.dst_ip AND b.t BETWEEN a.t - INTERVAL 60 SECOND AND a.t GROUP BY 1
), source AS (
  SELECT a.flow_uid, count(*) AS flows_from_source, count(DISTINCT b.dst_ip) AS hosts_from_source,
         count(DISTINCT b.destination_port) AS ports_from_source
  FROM flows a JOIN flows b ON a.src_ip = b.src_ip AND b.t BETWEEN a.t - INTERVAL 60 SECOND AND a.t GROUP BY 1
)
SELECT * FROM target JOIN source USING (flow_uid)
"""


def spell_slots(rows: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Which spell each slot of time belongs to: ``keys``, ``slot``, ``spell``, ``started``, ``ended``.

    ``rows`` has ``started`` and ``ended`` in microseconds.  A row joins its keys'
    spell if it starts at most ``gap`` after the latest end among all earlier rows.
    Slots are ``gap`` long, so rows that start in the same one always share a spell,
    and only one row for each slot needs sorting.  ``started`` and ``ended`` are the
    slot's; ``spell`` is the start of its spell.
    """
    slots = rows.groupBy(*keys, F.floor(F.col("started") / gap).alias("slot")).agg(F.min("started").alias("started"), F.max("ended").alias("ended"))
    order = Window.partitionBy(*keys).orderBy("slot")
    latest = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(latest.isNull() | (F.col("started") > latest + gap), F.col("started"))
    return slots.withColumn("opens", opens).withColumn("spell", F.last("opens", ignorenulls=True).over(order)).drop("opens")


def attack_episodes(flows: DataFrame, key: str = "flow_uid", pause: int = 600 * SECOND) -> DataFrame:
    """Every attacked host's episodes of each attack: when, how many flows and sources, how many bytes.

    Flows whose label is NULL or contains 'benign' are left out, and repeats of a
    ``key`` count once.  A pause longer than ``pause`` microseconds after the latest
    end so far begins a new episode.
    """
    types = {f.name: f.dataType for f in flows.schema.fields}
    columns = ["label", "dst_ip", "src_ip", "timestamp", "flow_duration", "fwd_packets_length_total", "bwd_packets_length_total"]
    attacks = distinct_flows(flows.where(~F.lower("label").contains("benign")), key, columns)
    start = F.unix_micros("timestamp")
    n_bytes = sum(filled(c, types[c]) for c in columns[-2:])
    timed = attacks.select(
        "dst_ip", "label", "src_ip", start.alias("started"), n_bytes.alias("n_bytes"),
        (start + F.greatest(F.coalesce("flow_duration", F.lit(0)), F.lit(0))).alias("ended"),
    )
    # Flows of one source in one slot become one row before anything else happens to them.
    sources = stored(timed.groupBy("dst_ip", "label", "src_ip", F.floor(F.col("started") / pause).alias("slot")).agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.count("*").alias("n_flows"), F.sum("n_bytes").alias("n_bytes")
    ))
    spells = spell_slots(sources, ["dst_ip", "label"], pause).select("dst_ip", "label", "slot", "spell")
    # Again one row for each source, now in an episode, so that counting distinct sources is counting rows.
    by_source = sources.join(spells, ["dst_ip", "label", "slot"]).groupBy("dst_ip", "label", "spell", "src_ip").agg(
        F.max("ended").alias("ended"), F.sum("n_flows").alias("n_flows"), F.sum("n_bytes").alias("n_bytes")
    )
    return by_source.groupBy("dst_ip", "label", "spell").agg(
        F.max("ended").alias("ended"), F.sum("n_flows").alias("n_flows"), F.count("src_ip").alias("n_sources"), F.sum("n_bytes").alias("n_bytes")
    ).select(
        "dst_ip", "label", F.timestamp_micros("spell").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
        "n_flows", "n_sources", "n_bytes",
    )


def _seen_times(flows: DataFrame, keys: list[str], span: int) -> DataFrame:
    """When there is a flow with the same ``keys`` in the last ``span``: ``keys``, ``since``, and ``until``, the first moment without.

    Flows in one slot of length ``span`` are near enough to each other to be one such
    time.  It ends early where the next slot's begins, so the times of equal keys never
    overlap.  Every flow is therefore counted in its own slot and announced to the one before.
    """
    rows = flows.select(*keys, "started", F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead"))
    own, following = (F.when(F.col("ahead") == i, F.col("started")) for i in (0, 1))
    slots = rows.groupBy(*keys, (F.floor(F.col("started") / span) - F.col("ahead")).alias("slot")).agg(
        F.min(own).alias("since"), F.max(own).alias("last"), F.min(following).alias("next")
    )
    return slots.where("since IS NOT NULL").select(*keys, "since", F.least(F.col("last") + span + 1, "next").alias("until"))


def _recent_counts(flows: DataFrame, key: str, host: str, total: str, distinct: dict[str, DataFrame], span: int) -> DataFrame:
    """``key`` and, over the flows of the same ``host`` in the last ``span``, their number and distinct values.

    ``total`` names the number of flows; ``distinct`` maps further names to the times
    at which each value counts.  A count is a running sum of such times' beginnings and ends.

    Times are cut where a slice ends.  What begins in a slice of a host then ends there,
    and its changes sum to zero.  So one running sum goes on from slice to slice and from
    host to host, which saves a window for each of the many hosts with few flows.
    """
    nobody = F.lit(None).cast(flows.schema[key].dataType).alias(key)
    times = flows.select(host, key, F.col("started").alias("since"), (F.col("started") + span + 1).alias("until"), F.lit(0).alias("count"))
    for number, seen in enumerate(distinct.values(), 1):
        times = times.unionByName(seen.select(host, nobody, "since", "until", F.lit(number).alias("count")))

    first = F.floor(F.col("since") / SLICE)
    cut = times.select("*", F.explode_outer(F.sequence(first, F.floor((F.col("until") - 1) / SLICE))).alias("slice"))
    begins = F.struct(
        F.greatest("since", F.col("slice") * SLICE).alias("at"), F.lit(1).alias("by"), F.when(first.eqNullSafe(F.col("slice")), F.col(key)).alias(key)
    )
    ends = F.struct(F.least("until", (F.col("slice") + 1) * SLICE).alias("at"), F.lit(-1).alias("by"), nobody)
    changes = cut.select(host, "slice", "count", F.explode(F.array(begins, ends)).alias("change")).select(host, "slice", "count", "change.*")
    changes = changes.withColumn("lot", F.pmod(F.xxhash64(host, "slice"), F.lit(LOTS)))
    until_now = Window.partitionBy("lot").orderBy(host, "slice", "at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(F.when(F.col("count") == i, F.col("by")).otherwise(0)).over(until_now).alias(n) for i, n in enumerate([total, *distinct])]
    return changes.select(key, *sums).where(F.col(key).isNotNull())


def host_context(flows: DataFrame, key: str = "flow_uid", span: int = 60 * SECOND) -> DataFrame:
    """What each flow's target and source did in the ``span`` microseconds up to it, itself included.

    Returns ``key``, ``flows_to_host`` and ``sources_to_host`` for the target, and
    ``flows_from_source``, ``hosts_from_source`` and ``ports_from_source`` for the
    source.  Repeats of a ``key`` count once; flows at the same time see each other.
    """
    once = distinct_flows(flows, key, ["timestamp", "src_ip", "dst_ip", "destination_port"])
    once = stored(once.withColumn("started", F.unix_micros("timestamp")).drop("timestamp"))
    pairs = _seen_times(once, ["dst_ip", "src_ip"], span)
    ports = _seen_times(once, ["src_ip", "destination_port"], span)
    target = _recent_counts(once, key, "dst_ip", "flows_to_host", {"sources_to_host": pairs}, span)
    source = _recent_counts(once, key, "src_ip", "flows_from_source", {"hosts_from_source": pairs, "ports_from_source": ports}, span)
    return target.join(source, key)
