"""Quality scores from a logistic regression on hashed word n-grams.

Weights are learned online by the follow-the-regularised-leader rule, which
leaves the weights of uninformative n-grams at exactly zero, and a document's
score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.calibration import logistic_curve
from tripmart.llm.hashing import PUNCTUATED, batches, mixed, word_hashes
from tripmart.llm.tables import held_out, sampled, table, training_rows

SLOTS = 1 << 18
#: Each learner adds one to this slot, so that its sum is their number.
COUNT_SLOT = SLOTS


def features(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Slots and values of each text: words, punctuation runs and pairs of them, with unit length.

    A word that follows itself counts as one repetition, whichever word it is.
    Slot 0 is the constant term.
    """
    words = word_hashes(texts, lower=False, kinds=PUNCTUATED)
    pairs = mixed(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])
    pairs[words.hashes[:-1] == words.hashes[1:]] = 1
    out = []
    for start, end in zip(words.starts[:-1], words.starts[1:]):
        grams = np.concatenate((words.hashes[start:end], pairs[start : max(start, end - 1)]))
        slots, counts = np.unique((grams % np.uint64(SLOTS - 1)).astype(np.int64) + 1, return_counts=True)
        values = np.sqrt(counts)
        norm = np.sqrt((values**2).sum()) or 1.0
        out.append((np.append(slots, 0), np.append(values / norm, 1.0)))
    return out


class Learner:
    """Follow-the-regularised-leader updates of a logistic regression, one document at a time."""

    def __init__(self, rate: float = 0.5, steady: float = 1.0, sparse: float = 0.02, ridge: float = 0.001):
        self.rate, self.steady, self.sparse, self.ridge = rate, steady, sparse, ridge
        self.pull, self.squares = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull, squares = self.pull[slots], self.squares[slots]
        strength = (self.steady + np.sqrt(squares)) / self.rate + self.ridge
        return -np.sign(pull) * np.maximum(np.abs(pull) - self.sparse, 0) / strength

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(slots)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))) - label) * values
        squares = self.squares[slots]
        self.pull[slots] += gradient - (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / self.rate * weights
        self.squares[slots] = squares + gradient**2


def fit(
    documents: DataFrame, labels: DataFrame, most_documents: int = 12_000, learners: int = 6, passes: int = 4
) -> np.ndarray:
    """Weights per slot, the mean of ``learners`` models that each learn from a share of the rows.

    At most about ``most_documents`` labelled documents are used, so a share fits
    in one task whatever the size of the corpus. Shares are dealt by doc_id, so the model
    doesn't depend on how the table is partitioned. A mean of models is too cautious,
    so the weights are stretched to fit as many other labelled documents. Without
    labelled documents every text scores the same.
    """
    known = labels.where(F.col("quality").isin(0, 1))
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5

    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        examples, at = [], 0
        texts, marks = rows.column("text").cast(pa.binary()).fill_null(b""), rows.column("label").to_pylist()
        for column in texts.chunks:
            found = column.to_pylist()
            for first, last in batches(found):
                for slots, values in features(found[first:last]):
                    examples.append((slots.astype(np.int32), values.astype(np.float32), marks[at]))
                    at += 1
        learner, order = Learner(), np.random.default_rng(4)
        for _ in range(passes):
            for i in order.permutation(len(examples)):
                learner.learn(*examples[i])
        weights = learner.weights()
        slots = np.append(np.flatnonzero(weights), COUNT_SLOT)
        return pa.table({"slot": pa.array(slots, pa.int64()), "weight": np.append(weights, 1.0)[slots]})

    learning = training_rows(documents, sampled(known.where(part > 1), most_documents), "quality")
    share = F.pmod(F.xxhash64("doc_id"), F.lit(learners)).alias("share")
    models = learning.select("doc_id", "text", "label", share).groupBy("share").applyInArrow(learn, "slot long, weight double")
    total = models.groupBy("slot").agg(F.sum("weight").alias("weight")).toArrow()
    weights = np.zeros(SLOTS + 1)
    weights[total.column("slot").to_numpy()] = total.column("weight").to_numpy()
    weights = weights[:COUNT_SLOT] / max(1.0, weights[COUNT_SLOT])
    rest = training_rows(documents, sampled(known.where(part == 1), most_documents), "quality")
    rows = rest.select("label", _product(rest, weights).alias("product")).toArrow()
    slope, offset = logistic_curve(rows.column("product").to_numpy(), rows.column("label").to_numpy())
    weights = weights * slope
    weights[0] += offset
    return weights


def _product(documents: DataFrame, weights: np.ndarray) -> Column:
    """Each text's dot product with the weights, as a column."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = column.cast(pa.binary()).fill_null(b"").to_pylist()
            products = [
                float(shared.value[slots] @ values)
                for first, last in batches(texts)
                for slots, values in features(texts[first:last])
            ]
            yield pa.array(products, pa.float64())

    return F.arrow_udf(score, "double")(F.col("text").cast("string"))


def with_score(documents: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """Add each document's score (0 to 1, higher: likelier good text) under a name, which it replaces if it exists.

    Only the text counts. Null and empty texts get the score of the constant term;
    repeated rows are scored alike, and other columns stay.
    """
    return documents.withColumn(name, 1 / (1 + F.exp(-_product(documents, weights))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a low bar of 0.3 keeps doubtful text, as lost good text can't be regained."""
    documents = table(spark, folder, "documents")
    scores = with_score(documents.select("doc_id", "text"), fit(documents, table(spark, folder, "labels")))
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
