"""Mining phrases whose words occur together more often than apart.

Runs of words are counted by fingerprints, which numpy takes from prefix sums of
polynomials, so a run costs the same whatever its length. A run can only be frequent if
the shorter runs within it are; a bitmap of fixed size holds the frequent ones of one
length and rules out most of the next. Only runs that are left are written out
as text, and counted by it, so texts that share a fingerprint are told apart.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.hashing import BASE, BASE_INVERSE, batches, byte_values, mixed, powers
from tripmart.llm.tables import stored, table

LONGEST = 4
BITMAP_BITS = 1 << 26
BLOCK_BYTES = (1 << 21) - 2

BREAKS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"
LAST_BREAK = re.compile(rb".*[.,;:!?\n\v\f\r]", re.DOTALL)
NEXT_BREAK = re.compile(rb"[.,;:!?\n\v\f\r]")
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
IS_WORD = ~np.isin(np.arange(256), list(BREAKS + BLANKS))


def segments(text: bytes, most: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Cut a very long text where a piece ends, so that no run of words is cut."""
    start = 0
    while len(text) - start > most:
        last = LAST_BREAK.match(text, start, start + most) or NEXT_BREAK.search(text, start + most)
        if last is None:
            break
        yield text[start : last.end()]
        start = last.end()
    yield text[start:]


class Block:
    """The words of several texts, and the fingerprints of their runs.

    Texts are in lower case (A-Z only). langs holds one language per text.
    bits below 64 make fingerprints collide more often.
    """

    def __init__(self, texts: list[bytes], langs: list[str], bits: int = 64):
        self.text = b"\n".join([*texts, b""]).lower()
        self.data = np.frombuffer(self.text, dtype=np.uint8)
        self.mask = np.uint64((1 << bits) - 1)
        inside = np.concatenate(([False], IS_WORD[self.data], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.begin, self.end = edges[::2], edges[1::2]
        self.piece = np.cumsum(IS_BREAK[self.data])[self.begin]
        room = 1 << int(len(self.data) + 1).bit_length()
        self.inverse = powers(BASE_INVERSE, room)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(byte_values(True)[self.data] * powers(BASE, room)[: len(self.data)], out=sums[1:])
        self.words = mixed((sums[self.end] - sums[self.begin]) * self.inverse[self.begin]) & self.mask
        self.sums = np.zeros(len(self.words) + 1, dtype=np.uint64)
        np.cumsum(self.words * powers(BASE, room)[: len(self.words)], out=self.sums[1:])
        ends = np.cumsum([len(text) + 1 for text in texts])
        self.langs, numbers = np.unique(np.array(langs, dtype=object), return_inverse=True)
        self.lang = numbers[np.searchsorted(ends, self.begin, "right")]
        self.seeds = np.array([_seed(lang) for lang in self.langs], dtype=np.uint64)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of a length that lie in one piece, and their fingerprints."""
        count = max(0, len(self.words) - length + 1)
        first = np.flatnonzero(self.piece[:count] == self.piece[length - 1 :][:count])
        plain = (self.sums[first + length] - self.sums[first]) * self.inverse[first]
        return first, mixed(plain + self.seeds[self.lang[first]] + np.uint64(length)) & self.mask

    def likely_runs(self, length: int, bitmaps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Runs of a length whose shorter runs may all be frequent, as far as the bitmaps (one per length) tell."""
        first, prints = self.runs(length)
        if length <= len(bitmaps):
            keep = _marked(bitmaps[length - 1], prints)
        elif bitmaps:
            shorter = np.zeros(len(self.words) + 1, dtype=bool)
            starts, below = self.runs(len(bitmaps))
            shorter[starts] = _marked(bitmaps[-1], below)
            keep = reduce(np.logical_and, (shorter[first + i] for i in range(length - len(bitmaps) + 1)))
        else:
            return first, prints
        return first[keep], prints[keep]

    def same_words(self) -> np.ndarray:
        """For each word, one that is certain to have the same text; its own number when in doubt."""
        _, first, group = np.unique(self.words, return_index=True, return_inverse=True)
        other, size = first[group], self.end - self.begin
        alike = np.flatnonzero(size == size[other])
        size, before = size[alike], np.cumsum(size[alike]) - size[alike]
        here = np.arange(size.sum()) + np.repeat(self.begin[alike] - before, size)
        differ = self.data[here] != self.data[here + np.repeat(self.begin[other[alike]] - self.begin[alike], size)]
        wrong = np.add.reduceat(differ, before, dtype=np.int64) > 0 if len(alike) else np.empty(0, bool)
        out = np.arange(len(other))
        out[alike[~wrong]] = other[alike[~wrong]]
        return out

    def phrases(self, first: np.ndarray, length: int) -> list[bytes]:
        """The runs of a length from the given words on, their words joined by single spaces."""
        places = zip(self.begin[first].tolist(), self.end[first + length - 1].tolist())
        return [b" ".join(self.text[begin:end].split()) for begin, end in places]


def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())


def _marked(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    slots = prints & np.uint64(BITMAP_BITS - 1)
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _blocks(rows: Iterator[pa.RecordBatch], bits: int) -> Iterator[Block]:
    for batch in rows:
        texts, langs = [], []
        pairs = zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("lang").to_pylist())
        for text, lang in pairs:
            for part in segments(text):
                texts.append(part)
                langs.append(lang)
        for first, last in batches(texts, BLOCK_BYTES, len(texts) + 1):
            yield Block(texts[first:last], langs[first:last], bits)


def _print_counts(texts: DataFrame, length: int, bitmaps: list[Broadcast], bits: int) -> DataFrame:
    """How often each fingerprint of a run's length occurs: lang (null), print, found.

    For single words, a row without a print counts all words of a language.
    """

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(rows, bits):
            _, prints = block.likely_runs(length, [bitmap.value for bitmap in bitmaps])
            prints, found = np.unique(prints, return_counts=True)
            langs = [None] * len(prints)
            keys = pa.array(prints.view(np.int64))
            if length == 1:
                langs += list(block.langs)
                keys = pa.concat_arrays([keys, pa.nulls(len(block.langs), pa.int64())])
                found = np.append(found, np.bincount(block.lang, minlength=len(block.langs)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), keys, pa.array(found, pa.int64())], ["lang", "print", "found"]
            )

    counts = texts.mapInArrow(count, "lang string, print long, found long")
    return counts.groupBy("lang", "print").agg(F.sum("found").alias("found"))


def _bitmap(prints: DataFrame) -> np.ndarray:
    """A bit for every fingerprint; of the same size however many there are."""
    slot = F.col("print").bitwiseAND(F.lit(BITMAP_BITS - 1))
    bit = F.expr("shiftleft(1L, cast(print & 63 as int))")
    rows = prints.groupBy(F.shiftright(slot, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(BITMAP_BITS // 64, dtype=np.uint64)
    out[rows.column("place").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return out


def _phrase_counts(texts: DataFrame, bitmaps: list[Broadcast], bits: int) -> DataFrame:
    """lang, phrase, words and a: the exact count of every run of up to four words that the bitmaps leave."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(rows, bits):
            same = block.same_words()
            for length in range(1, LONGEST + 1):
                first, prints = block.likely_runs(length, [bitmap.value for bitmap in bitmaps])
                _, pointer, group = np.unique(prints, return_index=True, return_inverse=True)
                other = first[pointer][group]
                alike = block.lang[first] == block.lang[other]
                for i in range(length):
                    alike &= same[first + i] == same[other + i]
                # Runs whose text isn't that of the occurrence pointed to stand for themselves.
                shown = np.concatenate((first[pointer], first[~alike]))
                found = np.concatenate((np.bincount(group[alike], minlength=len(pointer)), np.ones((~alike).sum(), int)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block.langs[block.lang[shown]], pa.string()),
                        pa.array(block.phrases(shown, length), pa.binary()).cast(pa.string()),
                        pa.array(np.full(len(shown), length), pa.int32()),
                        pa.array(found, pa.int64()),
                    ],
                    ["lang", "phrase", "words", "a"],
                )

    counts = texts.mapInArrow(count, "lang string, phrase string, words int, a long")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a"))


def frequent_runs(documents: DataFrame, least: int = 30, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """All runs of one to four words that occur at least ``least`` times in a language, and each language's words.

    The first table has lang, phrase, words (how many) and a (its count), the second
    lang and n. Texts are cut into pieces at punctuation and line ends, and runs lie
    within a piece; A-Z count as a-z. Null texts are empty, a null lang is ``und``.
    """
    texts = documents.select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
    )
    context = documents.sparkSession.sparkContext
    bitmaps: list[Broadcast] = []
    sizes = None
    for length in range(1, LONGEST):
        counts = _print_counts(texts, length, bitmaps, bits)
        counts = stored(counts.where((F.col("found") >= least) | F.col("print").isNull()), f"runs-of-{length}")
        if sizes is None:
            sizes = counts.where("print is null").select("lang", F.col("found").alias("n"))
        bitmaps.append(context.broadcast(_bitmap(counts.where("print is not null"))))
    runs = _phrase_counts(texts, bitmaps, bits).where(F.col("a") >= least)
    return stored(runs, "frequent-runs"), sizes


def _part(first: int, count: int | str) -> str:
    return f"array_join(slice(split(phrase, ' '), {first}, {count}), ' ')"


def collocations(documents: DataFrame, least: int = 30, best: int = 2000, contained: int = 80, bits: int = 64) -> DataFrame:
    """The best phrases of two to four words in each language.

    A phrase with count a is cut in two after its first k words, whose counts are l and
    r. Its score is 2,000,000 * a / (l + r), rounded down, at its lowest-scoring cut, the
    earliest if several score the same. A phrase within a longer one that has at least
    ``contained`` percent of its occurrences goes. Returns lang, rank (from 1), phrase,
    a, l, r, n (all words of the language) and score; more frequent phrases come first
    among equal scores, then those first in byte order. Repeated rows count each time,
    documents without words count for nothing, and an empty table gives an empty one.
    """
    runs, sizes = frequent_runs(documents, least, bits)
    phrases = runs.where("words > 1")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"head": F.expr(_part(1, "k")), "tail": F.expr(_part("k + 1", "words - k"))})
    parts = runs.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    cuts = cuts.join(parts, ["lang", "head"]).join(parts.toDF("lang", "tail", "r"), ["lang", "tail"])
    score = F.expr("2000000BD * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    shorter = phrases.where("words > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    shorter = shorter.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    longer = shorter.select("lang", F.expr(_part("start", "size")).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    left = scored.join(longer, ["lang", "phrase"], "left").where(
        F.expr(f"most is null or 100BD * most < {int(contained)}BD * a")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return collocations(table(spark, folder, "documents"))
