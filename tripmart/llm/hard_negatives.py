"""Mining hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Closeness is the inner product. Rows are kept in buckets of similar length, longest
first. To reach a score, a row's direction must lie within an angle of the anchor's,
which limits each of its coordinates to a range; the ranges of the coordinates in which
the anchor is strongest are looked up in sorted lists, and only rows that are in all of
them are multiplied out. The better the matches found so far, the narrower the ranges,
until even the longest rows left can't reach the score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import stored, table

ANCHORS_PER_BLOCK = 10_000
NUMBERS_PER_INDEX = 1 << 21
ROWS_PER_BUCKET = 2_000
FOCUS = 4
SLACK = 1e-9
LEAST = -(1 << 63)


class Bucket:
    """Rows of similar length, with their directions' coordinates in sorted lists."""

    def __init__(self, places: np.ndarray, directions: np.ndarray, longest: float):
        self.places, self.directions, self.longest = places, directions, longest
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self.lists:
            values = self.directions[:, coordinate]
            order = np.argsort(values)
            self.lists[coordinate] = order, values[order]
        return self.lists[coordinate]

    def candidates(self, direction: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
        """Places of the rows whose direction may have at least a cosine with the given one."""
        if cosine <= 0:
            return self.places
        angle = math.acos(min(1.0, cosine)) + SLACK
        hits = np.zeros(len(self.places), dtype=np.int8)
        for coordinate in focus:
            own = math.acos(max(-1.0, min(1.0, direction[coordinate])))
            order, values = self.sorted_list(coordinate)
            low = np.searchsorted(values, math.cos(min(math.pi, own + angle)) - SLACK, "left")
            high = np.searchsorted(values, math.cos(max(0.0, own - angle)) + SLACK, "right")
            hits[order[low:high]] += 1
        return self.places[hits == len(focus)]


class Index:
    """Length buckets over whole-numbered vectors of one size."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        doubles = vectors.astype(np.float64)
        # Doubles add up whole numbers exactly below 2**53, and much faster.
        exact = vectors.size == 0 or float(np.abs(doubles).max()) ** 2 * vectors.shape[1] < 2**53
        self.vectors = doubles if exact else vectors
        lengths = np.sqrt((doubles**2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.buckets = []
        for start in range(0, len(order), ROWS_PER_BUCKET):
            places = order[start : start + ROWS_PER_BUCKET]
            directions = doubles[places] / np.maximum(lengths[places], 1e-300)[:, None]
            self.buckets.append(Bucket(places, directions, float(lengths[places[0]])))

    def scan(self, anchor: np.ndarray, least: Callable[[], int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of all rows that may score at least ``least()``, which may rise between buckets."""
        query = anchor.astype(self.vectors.dtype)
        length = float(np.sqrt((anchor.astype(np.float64) ** 2).sum()))
        direction = anchor / (length or 1.0)
        focus = np.argsort(-np.abs(direction), kind="stable")[:FOCUS]
        for bucket in self.buckets:
            reach = length * bucket.longest
            if least() > reach * (1 + SLACK):
                return
            places = bucket.candidates(direction, focus, least() / reach if reach else 0.0)
            yield places, (self.vectors[places] @ query).astype(np.int64)


class Best:
    """The best rows found within a range of scores: highest score first, then smallest id."""

    def __init__(self, count: int, low: int = LEAST, high: int = -LEAST - 1):
        self.count, self.low, self.high = count, low, high
        self.ids = self.scores = np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        ids, scores = np.append(self.ids, ids[fits]), np.append(self.scores, scores[fits])
        order = np.lexsort((ids, -scores))[: self.count]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.count:
            self.low = int(self.scores[-1])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _indexes(rows: Iterator[pa.RecordBatch], by_label: bool) -> Iterator[Index]:
    """Index a task's rows, a bounded number at a time, vectors of each size (and label) apart."""

    def built(waiting: list[pa.RecordBatch]) -> Iterator[Index]:
        block = pa.Table.from_batches(waiting).combine_chunks()
        ids, labels = block.column("vec_id").to_numpy(), block.column("label").to_numpy()
        vectors = block.column("vector").combine_chunks()
        sizes = vectors.value_lengths().to_numpy()
        keys = np.stack([sizes, labels if by_label else np.zeros_like(labels)], axis=1)
        for size, label in np.unique(keys, axis=0):
            chosen = np.flatnonzero((keys == (size, label)).all(axis=1))
            yield Index(ids[chosen], labels[chosen], _matrix(vectors.take(pa.array(chosen)), size))

    waiting, numbers = [], 0
    for batch in rows:
        if len(batch):
            waiting.append(batch)
            numbers += len(batch.column("vector").flatten())
        if numbers >= NUMBERS_PER_INDEX:
            yield from built(waiting)
            waiting, numbers = [], 0
    if waiting:
        yield from built(waiting)


def _answers(columns: list[tuple], names: list[str]) -> pa.RecordBatch:
    arrays = [np.concatenate(column) for column in zip(*columns)] if columns else [np.empty(0, np.int64)] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(array, pa.int64()) for array in arrays], names)


def _positives(rows: DataFrame, anchors: DataFrame, count: int) -> DataFrame:
    """Each anchor's best rows of its own label: anchor_id, positive_id, positive_score."""
    names = ["anchor_id", "positive_id", "positive_score"]
    shared = rows.sparkSession.sparkContext.broadcast(_collected(anchors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in _indexes(batches, by_label=True):
            out = []
            for anchor, label, vector in shared.value:
                if label == index.labels[0] and len(vector) == index.vectors.shape[1]:
                    best = Best(count)
                    for places, scores in index.scan(vector, lambda: best.low):
                        other = index.ids[places] != anchor
                        best.add(index.ids[places][other], scores[other])
                    out.append((np.full(len(best.ids), anchor), best.ids, best.scores))
            yield _answers(out, names)

    return rows.mapInArrow(search, ", ".join(f"{name} long" for name in names))


def _negatives(rows: DataFrame, anchors: DataFrame, count: int, low: int, high: int) -> DataFrame:
    """The best rows of other labels for each anchor and positive, within a range set by the positive's score."""
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    shared = rows.sparkSession.sparkContext.broadcast(_collected(anchors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in _indexes(batches, by_label=False):
            out = []
            for anchor, label, vector, positives in shared.value:
                if len(vector) != index.vectors.shape[1]:
                    continue
                # Whole numbers n with low * positive <= 100 * n <= high * positive.
                wanted = [(p, Best(count, -(-low * p["score"] // 100), high * p["score"] // 100)) for p in positives]
                wanted = [(p, best) for p, best in wanted if best.low <= best.high]
                if not wanted:
                    continue
                for places, scores in index.scan(vector, lambda: min(best.low for _, best in wanted)):
                    other = index.labels[places] != label
                    for _, best in wanted:
                        best.add(index.ids[places][other], scores[other])
                for p, best in wanted:
                    fixed = [np.full(len(best.ids), value) for value in (anchor, p["id"], p["score"])]
                    out.append((*fixed, best.ids, best.scores))
            yield _answers(out, names)

    return rows.mapInArrow(search, ", ".join(f"{name} long" for name in names))


def _collected(anchors: DataFrame) -> list[tuple]:
    """A block of anchors as tuples, vectors as arrays."""
    columns = [column.to_pylist() for column in anchors.toArrow().columns]
    return [(anchor, label, np.array(vector, np.int64), *rest) for anchor, label, vector, *rest in zip(*columns)]


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and vector: the embedding's components times a scale, rounded down.

    Rows without an id, label or embedding go, as do those with a null or non-finite component.
    """

    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    )
    rows = rows.where("vec_id is not null and label is not null").where(F.forall("vector", finite))
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale)))))


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    Both tables have vec_id (unique), label and vector (whole numbers, whose products fit
    a long). An anchor's positives are the ``positives`` other rows of its label that
    score highest. A negative has another label and between ``low`` and ``high`` percent of
    the positive's score. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score, the ``negatives`` highest scores each; ties go to
    the smaller vec_id. Fewer are all returned, none give no row. Vectors are compared with
    those of as many components. Anchors go around in blocks of bounded size.
    """
    anchors = stored(anchors.dropDuplicates(["vec_id"]), "anchors")
    blocks = math.ceil((anchors.count() + 1) / ANCHORS_PER_BLOCK)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    found = [_positives(rows, anchors.where(block == i), positives) for i in range(blocks)]
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = reduce(DataFrame.union, found).withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    asked = stored(anchors.select("vec_id", "label", "vector").join(best, "vec_id"), "anchors-with-positives")
    found = [_negatives(rows, asked.where(block == i), negatives, low, high) for i in range(blocks)]
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with every seventh row's label moved on by one."""
    vectors = table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = stored(whole_vectors(vectors.withColumn("label", moved)), "whole-vectors")
    return mine_hard_negatives(rows, rows.where("vec_id % 100 = 0"))
