"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long string of hash bits and keeps the strings
sorted, so vectors that share a prefix lie together. A query first takes, in all
trees at once, the longest prefix it shares with any vector, and then shorter and
shorter ones until it has enough candidates; their distances are then exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import table

TREES = 12
HASH_BITS = 32
ROWS_PER_FOREST = 20_000
QUERIES_PER_BLOCK = 20_000


class Forest:
    """Sorted hash strings of a block of vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        random = np.random.default_rng(7)
        self.planes = random.standard_normal((TREES, vectors.shape[1], HASH_BITS))
        self.middle = [np.median(vectors[:10_000] @ planes, axis=0) for planes in self.planes]
        strings = self.strings(vectors)
        self.order = [np.argsort(tree, kind="stable") for tree in strings]
        self.sorted = [tree[order] for tree, order in zip(strings, self.order)]

    def strings(self, vectors: np.ndarray) -> list[np.ndarray]:
        weights = np.uint64(1) << np.arange(HASH_BITS - 1, -1, -1, dtype=np.uint64)
        return [
            ((vectors @ planes > middle).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64)
            for planes, middle in zip(self.planes, self.middle)
        ]

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query the vectors that share the longest prefix for which all trees together have enough."""
        strings = self.strings(queries)
        low = np.zeros((TREES, len(queries)), np.int64)
        high = np.full((TREES, len(queries)), len(self.vectors), np.int64)
        open_ = np.arange(len(queries))
        for cut in range(HASH_BITS):  # from whole strings up to one bit
            if not len(open_):
                break
            for tree in range(TREES):
                prefix = strings[tree][open_] >> np.uint64(cut) << np.uint64(cut)
                low[tree, open_] = np.searchsorted(self.sorted[tree], prefix, "left")
                high[tree, open_] = np.searchsorted(self.sorted[tree], prefix + (np.uint64(1) << np.uint64(cut)), "left")
            open_ = open_[(high - low)[:, open_].sum(axis=0) < enough]
        low[:, open_], high[:, open_] = 0, len(self.vectors)
        for query in range(len(queries)):
            ranges = [self.order[tree][low[tree, query] : high[tree, query]] for tree in range(TREES)]
            yield np.unique(np.concatenate(ranges))

    def nearest(self, queries: np.ndarray, enough: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query its candidates and their Euclidean distances."""
        for query, found in zip(queries, self.candidates(queries, enough)):
            yield found, np.sqrt(((self.vectors[found] - query) ** 2).sum(axis=1))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of vectors that can be compared: finite and not zero."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    def good(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return rows.where(F.forall("embedding", good) & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10, enough: int = 6_000) -> DataFrame:
    """The nearest vectors found for each query: query_id, rank (from 1), vec_id and score, the distance.

    Both tables have vec_id (unique) and embedding; a vector isn't its own
    neighbour. Nearest come first, ties go to the smaller vec_id, and fewer than
    ``count`` vectors are all returned. Vectors that are null, zero or hold
    null or infinite components take no part; a query meets the vectors of its own
    length. Each task indexes the rows it holds, 20,000 at a time, and looks at
    ``enough`` candidates per query and index, repeats between trees included. Queries
    go around in blocks of bounded size.
    """
    rows, asked = usable(vectors), usable(queries)
    blocks = math.ceil((asked.count() + 1) / QUERIES_PER_BLOCK)
    parts = [
        _search(rows, asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block), count, enough)
        for block in range(blocks)
    ]
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _by_length(rows: list[pa.RecordBatch]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The ids and vectors of some rows, one matrix for each length of vector."""
    if not rows:
        return {}
    table = pa.Table.from_batches(rows).combine_chunks()
    lengths = pc.list_value_length(table["embedding"])
    matrices = {}
    for length in lengths.unique().to_pylist():
        same = table.filter(pc.equal(lengths, length)).combine_chunks()
        values = pc.list_flatten(same["embedding"]).to_numpy()
        matrices[length] = same["vec_id"].to_numpy(), values.reshape(len(same), length)
    return matrices


def _search(rows: DataFrame, queries: DataFrame, count: int, enough: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(_by_length(queries.toArrow().to_batches()))

    def answer(block: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, (own, vectors) in _by_length(block).items():
            if length not in shared.value:
                continue
            ids, points = shared.value[length]
            out = []
            for query, (found, distance) in zip(ids, Forest(vectors).nearest(points, enough)):
                found, distance = found[own[found] != query], distance[own[found] != query]
                best = np.lexsort((own[found], distance))[:count]
                out.append((np.full(len(best), query), own[found][best], distance[best]))
            columns = [np.concatenate(column) for column in zip(*out)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if len(batch) and shared.value:
                waiting.append(batch)
            if sum(map(len, waiting)) >= ROWS_PER_FOREST:
                yield from answer(waiting)
                waiting = []
        if waiting:
            yield from answer(waiting)

    return rows.mapInArrow(search, "query_id long, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
