"""Joins whose broadcast side is size-checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def semi_join_checked(big: DataFrame, keys: DataFrame, on: str | list[str], max_broadcast_rows: int,
                      known_rows: int | None = None) -> DataFrame:
    """Rows of ``big`` whose key is in ``keys``.

    ``keys`` is counted first (repeated keys are harmless in a semi join, so
    they are not removed). Within ``max_broadcast_rows`` it is broadcast, so
    ``big`` is filtered where it is read and never shuffled; above that the join
    falls back to a shuffled semi join on the key. ``known_rows``, an upper
    bound already known to the caller, saves the count.
    """
    rows = known_rows if known_rows is not None else keys.count()
    if rows <= max_broadcast_rows:
        return big.join(F.broadcast(keys), on, "left_semi")
    return big.join(keys, on, "left_semi")


def join_checked(big: DataFrame, small: DataFrame, on: str | list[str], max_broadcast_rows: int,
                 how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when its counted size allows.

    Broadcasting keeps a hot key of ``big`` (one value holding a large share of
    its rows) spread over the tasks that read it, instead of landing in one
    shuffle partition; above the bound the join is left to the shuffled plan,
    where adaptive execution splits skewed partitions.
    """
    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
