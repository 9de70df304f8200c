"""Cutting a corpus into shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import table

#: Texts are ordered by hash and move in groups of equal leading hash bits, so there are this many groups at most.
GROUPS = 1 << 16
ROWS_PER_CELL = 10_000


def text_size(text: str = "text") -> Column:
    """Bytes that a document takes: its text in UTF-8 and a length of 8 bytes; a null text takes none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def _fill(state: Column, size: Column, capacity: Column) -> Column:
    """Whether the open shard takes a group: if it has room, or if it is empty."""
    return (state.used == 0) | (state.used + size <= capacity)


def _shards_needed(sizes: Column, capacity: Column) -> Column:
    """How many shards of a capacity the groups fill, each taking groups in order until the next doesn't fit."""
    none = F.struct(F.lit(1).alias("shards"), F.lit(0).cast("long").alias("used"))

    def put(state: Column, size: Column) -> Column:
        fits = _fill(state, size, capacity)
        return F.struct(
            F.when(fits, state.shards).otherwise(state.shards + 1).alias("shards"),
            F.when(fits, state.used + size).otherwise(size).alias("used"),
        )

    return F.aggregate(sizes, none, put, lambda state: state.shards)


def _smallest_capacity(sizes: Column, shards: int) -> Column:
    """Binary search for the smallest capacity at which the shards hold all groups; a larger group fills one alone."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), add)
    highest = F.ceil(total / shards) + F.array_max(sizes)
    bounds = F.struct(F.lit(1).cast("long").alias("low"), highest.alias("high"))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state.low + state.high) / 2)
        enough = _shards_needed(sizes, middle) <= shards
        return F.struct(
            F.when(enough, state.low).otherwise(F.least(middle + 1, state.high)).alias("low"),
            F.when(enough, middle).otherwise(state.high).alias("high"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.length(F.bin(highest))), bounds, halve, lambda state: state.high)


def _cuts(groups: Column, capacity: Column) -> Column:
    """The groups that open a new shard when each shard is filled up to the capacity."""
    start = F.struct(F.lit(0).cast("long").alias("used"), F.slice(groups, 1, 0).alias("cuts"))

    def put(state: Column, group: Column) -> Column:
        fits = _fill(state, group.size, capacity)
        return F.struct(
            F.when(fits, state.used + group.size).otherwise(group.size).alias("used"),
            F.when(fits, state.cuts).otherwise(F.array_append(state.cuts, group)).alias("cuts"),
        )

    return F.aggregate(groups, start, put, lambda state: state.cuts)


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Add shard (from 0) and slot (gapless from 0 within a shard) to every document.

    Texts move in groups of equal leading hash bits, so equal texts share a shard. The
    groups are put in order, largest first, and cut into shards of the smallest capacity
    that takes them all. A group beyond it, as one very common text makes, has a shard to
    itself, and the others still get nearly equal shares. Its rows are numbered in cells
    of bounded size. Null texts go together, rows that repeat a doc_id get slots of
    their own, and an empty table stays empty. Columns named shard or slot are
    replaced; all others are kept.
    """
    kept = [name for name in documents.columns if name.lower() not in ("shard", "slot")]
    group = F.shiftrightunsigned(F.xxhash64("text"), 48).alias("group")
    rows = documents.select(F.struct(*kept).alias("row"), "doc_id", group, text_size().alias("size"))
    sizes = rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    place = F.struct((-F.col("size")).alias("order"), "group", "size")
    plan = (
        sizes.agg(F.array_sort(F.collect_list(place)).alias("groups"), F.sum("rows").alias("rows"))
        .where("rows > 0")
        .withColumn("capacity", _smallest_capacity(F.col("groups.size"), shards))
        .select("rows", _cuts(F.col("groups"), F.col("capacity")).alias("cuts"))
        .first()
    )
    cuts, total = (plan.cuts, plan.rows) if plan else ([], 0)
    opened = [(-F.col("size") > cut.order) | ((-F.col("size") == cut.order) & (F.col("group") >= cut.group)) for cut in cuts]
    shard = reduce(add, [passed.cast("int") for passed in opened], F.lit(0)).alias("shard")

    per_cell = max(ROWS_PER_CELL, total // GROUPS)  # so there are at most twice as many cells as groups
    cells = F.broadcast(sizes.select("group", shard, F.ceil(F.col("rows") / per_cell).alias("cells")))
    placed = rows.drop("size").join(cells, "group").withColumn("cell", F.pmod(F.xxhash64("doc_id"), "cells"))
    counts = placed.groupBy("shard", "group", "cell").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("group", "cell")) - F.col("rows")
    offsets = F.broadcast(counts.select("group", "cell", before.alias("before")))
    within = F.row_number().over(Window.partitionBy("group", "cell").orderBy("doc_id")) - 1
    return (
        placed.withColumn("within", within)
        .join(offsets, ["group", "cell"])
        .select("row.*", "shard", (F.col("before") + F.col("within")).alias("slot"))
    )


def shard_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes, with its size and a checksum of its text."""
    documents = table(spark, folder, "documents").select(
        "doc_id",
        "text",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_documents(documents).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
