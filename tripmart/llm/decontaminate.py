"""Finding benchmark passages in documents, exact or with a few changed characters.

A passage with at most k edits shares a known number of its q-grams with the
text, all near one diagonal. Counting shared q-grams in overlapping diagonal bands
leaves few places, and an alignment within the band settles those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.hashing import LETTERED, text_batches
from tripmart.llm.tables import table

GRAM = 10  # gram_hashes puts ten letters together from eight and two
EDIT_SHARE = 0.06
LEAST_LENGTH = 24
FILTER_BITS = 22
MOST_BENCHMARK_BYTES = 1 << 23  # an index takes up to 40 times as much while it is built

#: Letters in lower case, everything between words as a space.
PLAIN = np.array([32 if not LETTERED[b] else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def normalized(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The text in lower case with one space between words, and where each byte came from."""
    data = PLAIN[np.frombuffer(b" " + text + b" ", np.uint8)]
    kept = np.flatnonzero((data != 32) | (np.concatenate(([0], data[:-1])) != 32))
    return data[kept], kept - 1


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the q-gram at each position."""
    if len(data) < GRAM:
        return np.empty(0, np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    two = data[:-1].astype(np.uint64) << np.uint64(8) | data[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    eight = four[:-4] << np.uint64(32) | four[4:]
    return (eight[: len(data) - GRAM + 1] * factor ^ two[8:]) * factor


class WholeTexts:
    """Short benchmark texts, found only where a document has all their words unchanged."""

    def __init__(self, items: list[tuple[object, np.ndarray]]):
        owners: dict[str, list[object]] = {}
        for item, text in items:
            owners.setdefault(text.tobytes().decode("latin-1"), []).append(item)
        self.search = ahocorasick.Automaton() if owners else None
        for text, same in owners.items():
            self.search.add_word(text, (len(text), same))
        if self.search:
            self.search.make_automaton()

    def matches(self, data: np.ndarray, source: np.ndarray) -> Iterator[tuple[object, int, int, int]]:
        """The first place of each text, like those of Passages."""
        seen: set[int] = set()
        found = self.search.iter(data.tobytes().decode("latin-1")) if self.search else ()
        for last, (length, items) in found:
            if id(items) not in seen:
                seen.add(id(items))
                # The spaces around the words belong to the text searched for, not to the place.
                start, end = int(source[last - length + 2]), int(source[last - 1]) + 1
                yield from ((item, start, end, 0) for item in items)


class Passages:
    """An index of benchmark texts by q-gram."""

    def __init__(self, items: list[tuple[object, bytes]]):
        kept = [(item, normalized(text)[0]) for item, text in items]
        self.short = WholeTexts([(item, text) for item, text in kept if 2 < len(text) < LEAST_LENGTH])
        kept = [(item, text) for item, text in kept if len(text) >= LEAST_LENGTH]
        self.items = [item for item, _ in kept]
        self.texts = [text for _, text in kept]
        lengths = np.array([len(text) for text in self.texts], np.int64)
        grams = lengths - GRAM + 1
        self.edits = np.minimum(np.floor(lengths * EDIT_SHARE), (grams - 1) // GRAM).astype(np.int64)
        self.shared = grams - self.edits * GRAM
        hashes = np.concatenate([np.empty(0, np.uint64), *map(gram_hashes, self.texts)])
        owners = np.repeat(np.arange(len(kept), dtype=np.int32), grams)
        places = np.arange(len(hashes), dtype=np.int32) - (np.cumsum(grams) - grams).astype(np.int32)[owners]
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners, self.places = hashes[order], owners[order], places[order]
        self.seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.seen[hashes >> np.uint64(64 - FILTER_BITS)] = True

    def matches(self, text: bytes) -> list[tuple[object, int, int, int]]:
        """(item, start, end, edits) of each passage in the text, in byte offsets; one place per item, the best."""
        data, source = normalized(text)
        return self._matches(data, source, gram_hashes(data)) + list(self.short.matches(data, source))

    def _matches(self, data: np.ndarray, source: np.ndarray, grams: np.ndarray) -> list[tuple[object, int, int, int]]:
        at = np.flatnonzero(self.seen[grams >> np.uint64(64 - FILTER_BITS)])
        if not len(self.items) or len(at) < self.shared.min():
            return []
        low = np.searchsorted(self.hashes, grams[at], "left")
        counts = np.searchsorted(self.hashes, grams[at], "right") - low
        hit = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        item, diagonal = self.owners[hit].astype(np.int64), np.repeat(at, counts) - self.places[hit] + (1 << 20)
        band = diagonal // (self.edits[item] + 1)
        keys, shared = np.unique(np.concatenate((item << 40 | band, item << 40 | band - 1)), return_counts=True)
        best: dict[int, tuple[int, int, int]] = {}
        for key in keys[shared >= self.shared[keys >> 40]]:
            i, edits = int(key >> 40), int(self.edits[key >> 40])
            start = int(key & (1 << 40) - 1) * (edits + 1) - (1 << 20)
            found = aligned(self.texts[i], data, start, 2 * edits + 1, edits)
            if found and (i not in best or found[2] < best[i][2]):
                best[i] = found
        return [(self.items[i], int(source[a]), int(source[b - 1]) + 1, edits) for i, (a, b, edits) in best.items()]


def aligned(item: np.ndarray, text: np.ndarray, start: int, width: int, most: int) -> tuple[int, int, int] | None:
    """Align the whole item with text on diagonals start to start + width; (start, end, edits) if within ``most``.

    Cell d of a row stands for the text position row + start + d. The item may
    begin on any diagonal of the band widened by ``most`` on either side.
    """
    start, width = start - most, width + 2 * most
    steps = np.arange(width)
    padded = np.full(len(item) + width, -1, np.int64)
    first, last = max(0, start), min(len(text), start + len(padded))
    if first < last:
        padded[first - start : last - start] = text[first:last]
    cost, origin = np.zeros(width, np.int64), steps.copy()
    for row, letter in enumerate(item):
        moved = cost + (padded[row : row + width] != letter)
        skipped = np.append(cost[1:] + 1, 1 << 30)  # a letter of the item that the text lacks
        begun = np.where(skipped < moved, np.append(origin[1:], 0), origin)
        packed = (np.minimum(moved, skipped) - steps << 20) | begun
        packed = np.minimum.accumulate(packed)  # letters of the text that the item lacks
        cost, origin = (packed >> 20) + steps, packed & (1 << 20) - 1
    end = int(np.argmin(cost))
    if cost[end] > most:
        return None
    a, b = max(0, start + int(origin[end])), min(len(text), start + len(item) + end)
    return (a, b, int(cost[end])) if a < b else None


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark texts found in documents: doc_id, item_id, start, end (characters) and edits.

    Case, punctuation and spacing don't count, and a passage may differ in up to 6 %
    of its characters; one of fewer than 22 letters and spaces is found only as it
    is, in whole words. Null texts and those without letters or digits match nothing.
    Each pair of a document row and a benchmark row gives one row at most. The benchmark is read in blocks of bounded
    size, and each block meets all documents.
    """
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil((size + 1) / MOST_BENCHMARK_BYTES)
    parts = [
        _found(documents, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block))
        for block in range(blocks)
    ]
    return reduce(DataFrame.union, parts)


def _found(documents: DataFrame, items: DataFrame) -> DataFrame:
    rows = [(row.item_id, row.text.encode()) for row in items.collect()]
    passages = documents.sparkSession.sparkContext.broadcast(Passages(rows))
    key, item = (frame.schema[c].dataType.simpleString() for frame, c in ((documents, "doc_id"), (items, "item_id")))
    schema = f"item_id {item}, start bigint, end bigint, edits bigint"

    def find(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            owners, found = [], []
            for first, _, texts in text_batches(batch.column("text")):
                for i, text in enumerate(texts, first):
                    for item_id, start, end, edits in passages.value.matches(text):
                        before = len(text[:start].decode("utf-8", "ignore"))
                        length = len(text[start:end].decode("utf-8", "ignore"))
                        owners.append(i)
                        found.append((item_id, before, before + length, edits))
            columns = list(zip(*found)) if found else [[], [], [], []]
            items_type = pa.int64() if item == "bigint" else pa.int32() if item == "int" else pa.string()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owners, pa.int64())),
                    pa.array(columns[0], items_type),
                    *(pa.array(c, pa.int64()) for c in columns[1:]),
                ],
                ["doc_id", "item_id", "start", "end", "edits"],
            )

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(find, f"doc_id {key}, {schema}")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the corpus, with its document and place."""
    return find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
