"""From raw documents to a tokenized training corpus, stage by stage.

Each stage takes the documents that the one before it kept and applies one
operator of ``flowprofiler.llm`` to all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowprofiler.llm.leaks import drop_leaked
from flowprofiler.llm.mixing import take_mixture
from flowprofiler.llm.quality import drop_low_quality
from flowprofiler.llm.simhash import drop_near_duplicates
from flowprofiler.llm.tokens import store_tokens
from flowprofiler.sources.storage import fresh_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the folder's ``benchmark`` items."""
    return drop_leaked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the sources' target proportions; a repeated one is a repeated row."""
    return take_mixture(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in the binary store, described document by document from its files."""
    return store_tokens(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("mixing to target weights", mix_to_weights),
    ("token ids", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each stage's output is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_folder(spark, "corpus", str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
