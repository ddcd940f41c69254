"""Mixing sources to target weights, by weighted fair queueing.

Every source is a queue of documents in shuffled order, and all queues are
served side by side, each at a rate equal to its target.  A document's virtual
finish time is the words its source has delivered by its end, divided by the
source's target.  Sorting by that time interleaves the sources in proportion
along the whole stream, and the total budget is reached at time 1, where every
source has delivered its target; what starts later is left out.

Everything is DataFrame and SQL work.  Running totals are taken within slices of
each source and carried over a small table of slice totals, so the largest
source is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from flowprofiler.llm.quality import SPACES
from flowprofiler.operators.joins import join_small

WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but the six ASCII spaces; null has none."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, 0).otherwise(F.size(F.split(trimmed, r"[ \t-\r]+"))).cast("long")


def _source_key() -> Column:
    """A join key that tells a null source from every named one."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def source_targets(sources: DataFrame, share: float = 1.5, passes: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of one row per source with ``source_size`` and ``weight``.

    The targets share ``share`` of all sizes by weight.  None passes ``passes``
    times its source's size; the excess goes to the other sources by weight,
    until none is above.
    """
    most = F.col("source_size") * passes
    by_need = W.Window.orderBy(most / F.col("weight"), "source")
    total = F.sum("source_size").over(W.Window.partitionBy())
    before = F.coalesce(F.sum(most).over(by_need.rowsBetween(W.Window.unboundedPreceding, -1)), F.lit(0.0))
    # Words for each unit of weight, if just the sources before this one are at their limit.
    level = (total * share - before) / F.sum("weight").over(by_need.rowsBetween(0, W.Window.unboundedFollowing))
    levels = sources.withColumn("_level", level)
    held = F.max(F.when(F.col("_level") * F.col("weight") <= most, F.col("_level"))).over(W.Window.partitionBy())
    return levels.withColumn("_held", held).withColumn(
        "target", F.coalesce(F.least(most, F.col("_held") * F.col("weight")), most).cast("double")
    ).drop("_level", "_held")


def schedule_mixture(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, passes: float = 2.0, seed: int = 7
) -> DataFrame:
    """One row per document, sorted by virtual finish time: what the mixture takes of it, and when.

    Columns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``before`` (words of its source served before it in a pass),
    ``taken`` (words the mixture takes, all passes together) and ``finish``
    (virtual time at the end of its first pass; null in a source without
    words).  The sources, in the order of their names' code points and null
    last, weigh ``weights``, repeated as needed.  The document in service at
    time 1 is cut there, so each source gives its target to the word.  The
    order depends on ``seed`` and ``doc_id`` alone, so reruns agree, whatever the
    session's settings.  A null text has no words; an empty table gives an empty
    schedule.
    """
    # Slices are ranges of _turn, so that their number does not change the order.
    slice_bits = (4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = sized.withColumn("_source", _source_key()).withColumn("_turn", F.xxhash64(F.lit(seed), "doc_id"))
    sized = sized.withColumn("_slice", F.shiftright("_turn", 64 - slice_bits)).checkpoint()

    lots = sized.groupBy("_source", "_slice").agg(F.first("source").alias("source"), F.sum("size").alias("_lot"))
    earlier = W.Window.partitionBy("_source").orderBy("_slice").rowsBetween(W.Window.unboundedPreceding, -1)
    lots = lots.withColumn("_offset", F.coalesce(F.sum("_lot").over(earlier), F.lit(0))).checkpoint()
    sources = lots.groupBy("_source").agg(F.first("source").alias("source"), F.sum("_lot").alias("source_size"))
    place = F.row_number().over(W.Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))).cast("int") + 1)
    sources = source_targets(sources.withColumn("weight", weight), share, passes).drop("source", "weight")

    lots = lots.select("_source", "_slice", "_offset").join(sources, "_source").checkpoint()
    queue = W.Window.partitionBy("_source", "_slice").orderBy("_turn", "doc_id", "size").rowsBetween(W.Window.unboundedPreceding, -1)
    served = sized.join(lots, ["_source", "_slice"]).withColumn("before", F.col("_offset") + F.coalesce(F.sum("size").over(queue), F.lit(0)))
    budget = F.round("target").cast("long")

    def taken(in_pass: int) -> Column:
        left = budget - in_pass * F.col("source_size") - F.col("before")
        return F.greatest(F.lit(0).cast("long"), F.least("size", left))

    rows = served.withColumn("taken", sum((taken(i) for i in range(1, int(-(-passes // 1)))), taken(0)))
    rows = rows.withColumn("finish", F.when(F.col("target") > 0, (F.col("before") + F.col("size")) / F.col("target")))
    return rows.select("doc_id", "source", "size", "source_size", "target", "before", "taken", "finish", "_source", "_turn").orderBy("finish", "doc_id")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture's schedule over every document of the folder."""
    return schedule_mixture(spark.read.parquet(f"{folder}/documents.parquet")).drop("_source", "_turn", "before")


def take_mixture(documents: DataFrame, **options) -> DataFrame:
    """The mixture's documents themselves, whole, repeated ones as repeated rows.

    Within a source the documents are taken in shuffled order up to a cut, so a
    small table of each source's cut decides for every document, and no text
    moves.  The document at the cut is taken if at least half of it is due.
    """
    schedule = schedule_mixture(documents, **options)
    times = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(1)
    cuts = schedule.withColumn("_times", times.cast("int")).groupBy("_source").agg(
        F.min("_times").alias("_least"),
        F.max(F.when(F.col("size") > 0, F.struct("_times", "_turn"))).alias("_last"),
    ).checkpoint()
    turn = F.xxhash64(F.lit(options.get("seed", 7)), "doc_id")
    marked = documents.select(F.struct(*documents.columns).alias("_document"), _source_key().alias("_source"), turn.alias("_at"))
    marked = join_small(marked, cuts, "_source")
    due = F.when(F.col("_at") <= F.col("_last._turn"), F.col("_last._times")).otherwise(F.col("_least"))
    copies = F.when(F.col("_last").isNull(), 1).otherwise(due)
    return marked.where(copies > 0).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select("_document.*")
