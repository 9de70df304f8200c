"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.joins import join_checked
from tripmart.session import run_folder

MAX_BROADCAST_ROWS = 2_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write a frame to a new table in the shared folder and read it back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost. zstd makes tables that hold much text smaller.
    """
    path = run_folder(frame.sparkSession, label)
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def training_rows(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """text and label of the labelled documents that a model may learn from.

    Documents whose crc32(doc_id as text) is divisible by 5 are held out to
    measure the model and never returned; nor are rows without a label.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    return documents.select("doc_id", "text").join(known.where(~held_out("doc_id")), "doc_id").select(
        "doc_id", "text", "label"
    )


def held_out(key: str):
    """Whether a row belongs to the fifth of the ids that models never learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sampled(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, chosen by doc_id and so the same in every run; all when there are fewer."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't among the rejected ones; those without a doc_id stay."""
    rejected = stored(rejected, "rejected")
    return join_checked(documents, rejected, "doc_id", MAX_BROADCAST_ROWS, "left_anti").select(*documents.columns)
