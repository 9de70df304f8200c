"""Finding and dropping exact copies of texts, whatever the size of a group of copies.

Texts are compared by their SHA-256. A Misra-Gries summary names the few digests
that may be frequent; these are counted, and the row to keep of each is broadcast, so
their copies are recognised where they are read. All other digests are rare enough
to be brought together by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import stored, table

#: A text on more than this share of all rows is found by the summary, which names at most 1 / SHARE digests.
SHARE = 0.001

COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text in UTF-8, in lower-case hex; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)


def frequent_texts(digests: DataFrame, share: float = SHARE) -> DataFrame:
    """digest, keep_id and group_size of every digest on more than a share of the rows.

    The summary may also name rarer digests. They are counted like the others, so
    what is returned is exact for each, and there are never more than 1 / share.
    """
    named = digests.freqItems(["digest"], share).select(F.explode("digest_freqItems").alias("digest")).distinct()
    return digests.join(F.broadcast(named), "digest").groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def copy_groups(documents: DataFrame, share: float = SHARE) -> DataFrame:
    """Each document's group of equal texts: doc_id, digest, keep_id, group_size and kept.

    keep_id is the largest doc_id of the group, and kept says whether the row has it.
    A null text equals an empty one. Rows without a doc_id only stay when their whole
    group has none; rows that repeat a doc_id and its text share their fate. An empty
    table gives an empty one. Only doc_id and text are read.
    """
    digests = stored(documents.select("doc_id", text_digest().alias("digest")), "text-digests")
    frequent = stored(frequent_texts(digests, share), "frequent-texts")
    marked = digests.join(F.broadcast(frequent), "digest", "left")
    group = Window.partitionBy("digest")
    rare = marked.where("group_size is null").withColumns(
        {"keep_id": F.max("doc_id").over(group), "group_size": F.count("*").over(group)}
    )
    found = marked.where("group_size is not null").union(rare)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_copies(documents: DataFrame, share: float = SHARE) -> DataFrame:
    """The documents without exact copies: of equal texts the row with the largest doc_id stays.

    All columns stay, whatever their names. The rows to drop are looked up by doc_id
    and digest. Null and repeated ids are treated as in copy_groups.
    """
    dropped = copy_groups(documents, share).where(~F.col("kept"))
    dropped = dropped.select(F.struct("doc_id", "digest").alias("dropped")).distinct()
    rows = documents.select(
        F.struct(*documents.columns).alias("row"), F.struct("doc_id", text_digest().alias("digest")).alias("key")
    )
    return rows.join(dropped, F.col("key").eqNullSafe(F.col("dropped")), "left_anti").select("row.*")


def exact_copy_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text's digest, the size of its group of equal texts and the document kept of it."""
    groups = copy_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
