"""Partitioning decisions taken from the plan, not hard-coded."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, key: str, min_partitions: int | None = None, scan: DataFrame | None = None) -> DataFrame:
    """Hash-spread ``df`` on ``key`` when it was read as fewer partitions than there are cores.

    Meant for inputs with few, heavy rows (API page bodies of many megabytes):
    decoding them is CPU-bound, so a handful of input splits would leave most
    cores idle. A large input already arrives in many splits and passes
    through untouched, so at scale this adds no shuffle. ``scan`` is the plain
    table that ``df`` was joined from: counting the partitions of a join would
    run its shuffles.
    """
    cores = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if (df if scan is None else scan).rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
