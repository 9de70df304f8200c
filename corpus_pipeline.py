"""From raw documents to token ids: the steps that prepare a corpus for training.

Each stage takes (spark, docs, folder) and returns the documents that it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import toxicity
from tripmart.llm.byte_bpe import default_rank_file, encode_documents
from tripmart.llm.decontaminate import find_passages
from tripmart.llm.jaccard_join import similar_groups
from tripmart.llm.line_templates import drop_recurring_lines
from tripmart.llm.tables import stored, table, without


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    score = max(docs.columns, key=len) + "_toxicity"  # longer than every name that docs has
    return toxicity.with_score(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines and passages that earlier documents have; every document stays."""
    return drop_recurring_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    copies = similar_groups(docs, words=5, percent=80).where("component_id <> doc_id")
    return without(docs, copies.select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    return without(docs, find_passages(docs, table(spark, folder, "benchmark")).select("doc_id").distinct())


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids; text becomes what they decode to."""
    coded = encode_documents(docs, default_rank_file())
    return coded.withColumn("text", coded.decoded.cast("string")).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each on the stored result of the one before."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
