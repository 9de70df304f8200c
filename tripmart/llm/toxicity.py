"""Toxicity scores from two models of strings of letters, one per class.

The strings are the beginnings of words and, in long words, strings of eight letters, so
that inflected and compounded forms of an expression count too. Each class has discounted
counts; what the discount sets free goes to a distribution that both classes share: in
how many documents of the whole corpus a string occurs. A rare string is thus about as
likely in either class, and only what one class uses markedly more often moves the score.

A text scores as its most telling few successive strings do, since one insult makes a long
text toxic while its mean over the text would hardly move. Clean text around it thus never
lowers a score, and insults made of several ordinary words aren't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.calibration import logistic_curve
from tripmart.llm.hashing import LETTERED, mixed, text_batches
from tripmart.llm.tables import held_out, sampled, table, training_rows

DISCOUNT = 0.75

#: Letters in lower case, everything between words as a space.
PLAIN = np.array([ord(" ") if not LETTERED[b] else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class KnownStrings:
    """A hash table of strings, each with a slot of its own; all other strings lead to empty slots.

    The same strings get the same slots in every process, so only they are sent, not the table.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.sort(keys)
        self.keys = np.zeros(1 << (2 * len(keys) + 1).bit_length(), np.uint64)
        self.mask = np.uint64(len(self.keys) - 1)
        slots = (keys & self.mask).astype(np.int64)
        while len(keys):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = keys[free]
            left = self.keys[slots] != keys
            keys, slots = keys[left], (slots[left] + 1) & int(self.mask)

    def __reduce__(self) -> tuple:
        return KnownStrings, (self.keys[self.keys != 0],)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        out = (keys & self.mask).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            there = self.keys[out[left]]
            left = left[(there != 0) & (there != keys[left])]
            out[left] = (out[left] + 1) & int(self.mask)
        return out


@dataclass(frozen=True)
class ClassModels:
    """log P(string | toxic) - log P(string | ordinary) per slot, and the curve that makes it a probability."""

    known: KnownStrings
    ratios: np.ndarray
    window: int
    slope: float = 1.0
    offset: float = 0.0

    def strongest(self, texts: list[bytes]) -> np.ndarray:
        """Per text the highest mean log-ratio of any ``window`` successive strings; 0 without letters."""
        keys, starts = string_keys(texts)
        sums = np.concatenate(([0.0], np.cumsum(self.ratios[self.known.slots(keys)], dtype=np.float64)))
        out = np.zeros(len(texts))
        for i, (start, end) in enumerate(zip(starts[:-1], starts[1:])):
            width = min(self.window, end - start)
            if width:
                out[i] = (sums[start + width : end + 1] - sums[start : end + 1 - width]).max() / width
        return out


def string_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One key per letter: that of the letter and those before it in its word, eight bytes at most.

    Different strings have different keys, none of them 0. Text i owns the keys from starts[i] to starts[i + 1].
    """
    data = PLAIN[np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)]
    letters = np.flatnonzero(data != 32)
    if not len(letters):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    padded = np.concatenate((np.zeros(7, np.uint64), data.astype(np.uint64)))
    packed = np.zeros(len(data), np.uint64)
    for back in range(8):
        packed |= padded[7 - back : len(padded) - back] << np.uint64(56 - 8 * back)
    spaces = np.flatnonzero(data == 32)
    place = letters - spaces[np.searchsorted(spaces, letters) - 1]
    packed = packed[letters] >> (np.uint64(64) - np.uint64(8) * np.minimum(place, 8).astype(np.uint64))
    ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return mixed(packed), np.searchsorted(letters, ends)


def document_frequencies(documents: DataFrame, known: KnownStrings) -> tuple[np.ndarray, int]:
    """In how many documents each known string occurs, by slot, and the sum of that over all strings there are."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, every = shared.value, 0
        total = np.zeros(len(table.keys), dtype=np.int64)
        for batch in rows:
            for _, _, texts in text_batches(batch.column(0)):
                keys, starts = string_keys(texts)
                distinct = np.concatenate([np.unique(keys[a:b]) for a, b in zip(starts[:-1], starts[1:])])
                every += len(distinct)
                total += np.bincount(table.slots(distinct), minlength=len(total))
        used = np.flatnonzero((total > 0) & (table.keys != 0))
        # Slot -1 stands for all strings.
        slots, counts = np.append(used, -1), np.append(total[used], every)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts)], ["slot", "n"])

    rows = documents.select(F.col("text").cast("string")).mapInArrow(count, "slot long, n long")
    sums = rows.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slots, counts = sums.column("slot").to_numpy(), sums.column("n").to_numpy()
    out = np.zeros(len(known.keys))
    out[slots[slots >= 0]] = counts[slots >= 0]
    return out, int(counts[slots < 0].sum())


def class_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the labelled documents' strings, and how often each occurs in ordinary and in toxic ones."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            labels = batch.column("label").to_numpy()
            for first, last, texts in text_batches(batch.column("text")):
                keys, starts = string_keys(texts)
                toxic = np.repeat(labels[first:last], np.diff(starts))
                distinct, place = np.unique(keys, return_inverse=True)
                counts = [np.bincount(place[toxic == label], minlength=len(distinct)) for label in (0, 1)]
                columns = [pa.array(distinct.view(np.int64)), *map(pa.array, counts)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "ordinary", "toxic"])

    rows = labelled.select("text", "label").mapInArrow(count, "key long, ordinary long, toxic long")
    sums = rows.groupBy("key").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.array([sums.column(name).to_numpy() for name in ("ordinary", "toxic")], dtype=np.float64)
    return sums.column("key").to_numpy().astype(np.int64).view(np.uint64), counts


def fit(documents: DataFrame, labels: DataFrame, most_documents: int = 10_000, window: int = 6) -> ClassModels:
    """Fit both models and the curve that turns their difference into a probability.

    Class counts come from at most about ``most_documents`` labelled documents and
    the curve from as many others; the shared counts come from all documents, but only
    those of strings that the labelled ones hold are gathered: others say nothing.
    Without labelled documents of both classes every text scores the same.
    """
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    known = labels.where(F.col("toxic").isin(0, 1))
    keys, found = class_counts(training_rows(documents, sampled(known.where(part > 1), most_documents), "toxic"))
    strings = KnownStrings(keys)
    counts = np.zeros((2, len(strings.keys)))
    counts[:, strings.slots(keys)] = found
    frequencies, every = document_frequencies(documents, strings)
    shared = np.maximum(frequencies, 1) / max(every, 1)
    kept = np.maximum(counts - DISCOUNT, 0)
    freed = counts.sum(axis=1, keepdims=True) - kept.sum(axis=1, keepdims=True) + 1
    ordinary, toxic = (kept + freed * shared) / (counts.sum(axis=1, keepdims=True) + 1)
    model = ClassModels(strings, (np.log(toxic) - np.log(ordinary)).astype(np.float32), window)
    rest = training_rows(documents, sampled(known.where(part == 1), most_documents), "toxic")
    rows = rest.select("label", _strength(rest, model).alias("strength")).toArrow()
    slope, offset = logistic_curve(rows.column("strength").to_numpy(), rows.column("label").to_numpy())
    return replace(model, slope=slope, offset=offset)


def _strength(documents: DataFrame, model: ClassModels) -> Column:
    """Each text's strongest window, as a column."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [shared.value.strongest(texts) for _, _, texts in text_batches(column)]
            yield pa.array(np.concatenate([np.empty(0), *found]))

    return F.arrow_udf(score, "double")(F.col("text").cast("string"))


def with_score(documents: DataFrame, model: ClassModels, name: str = "score") -> DataFrame:
    """Add each document's score (0 to 1, higher: likelier toxic) under a name, which it replaces if it exists.

    Only the text counts. Null and empty texts get the score of a text without any
    telling string; repeated rows are scored alike, and other columns stay.
    """
    return documents.withColumn(name, 1 / (1 + F.exp(-(_strength(documents, model) * model.slope + model.offset))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a mark on those that the models never learned from."""
    documents = table(spark, folder, "documents")
    scores = with_score(documents.select("doc_id", "text"), fit(documents, table(spark, folder, "labels")))
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
