"""Near-duplicate groups by an exact Jaccard join over word shingles.

Each document's set of shingles is cut into parts by hash value, and each part
is folded into one word by XOR, so that the number of differing words is at
most the number of shingles that two sets don't share. Two sets similar enough
can differ in a known number of shingles only; among one more non-empty parts
at least one is equal. A join on equal parts, per band of set sizes, therefore
finds every similar pair, and shared shingles are then counted exactly.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.components import components
from tripmart.llm.hashing import mixed, text_batches, word_hashes
from tripmart.llm.tables import stored, table
from tripmart.operators.joins import semi_join_checked

HASH_BITS = 53
HASH_MASK = np.uint64((1 << HASH_BITS) - 1)
MAX_BROADCAST_ROWS = 2_000_000
BLOCK_ROWS = 4096
#: Bytes of text hashed at once; several 64-bit numbers per byte are kept for it.
TEXT_BYTES = 1 << 18
LEADERS = 256


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` (Jaccard).

    documents needs doc_id (unique) and text; other columns are ignored. Words
    are runs of characters other than ASCII white space, A-Z in lower case. A
    document's set holds its distinct shingles of ``words`` words; a shorter
    text is one shingle as a whole. Null, empty and blank texts have no shingles
    and are linked with nothing.

    Returns one row per document: doc_id, n_shingles and component_id, the
    smallest doc_id that can be reached over links, the document's own included.
    An empty table gives no rows. Sets are compared by 64-bit fingerprints of
    shingles; two different texts are taken for equal with a chance of about one
    in 10**19 per pair.
    """
    sets = stored(_shingle_sets(documents, words, percent), "shingle-sets")
    buckets = stored(_buckets(sets), "equal-parts")
    known = stored(_described(sets, buckets), "candidates")
    first = buckets.select(F.col("leader").alias("a"), F.col("node").alias("b"))
    tied = components(_linked(first, known, documents, words, percent))
    second = _pairs_with_other_leaders(buckets, tied)
    tied = components(_linked(second, known, documents, words, percent).union(tied))
    rest = _unsettled_pairs(buckets, tied, known, percent)
    roots = components(_linked(rest, known, documents, words, percent).union(tied))
    classes = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    lowest = roots.join(classes, "node").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    linked = roots.join(lowest, "root").select("node", "lowest")
    named = classes.join(linked, "node", "left").select("node", F.coalesce("lowest", "doc_id").alias("component_id"))
    return sets.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def shingles(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes per text; text i owns values[starts[i]:starts[i + 1]].

    At most 2048 texts, whose numbers share the 64 bits of a value while sorting.
    """
    found = word_hashes(texts)
    counts, weights = np.diff(found.starts), mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    room = max(0, len(owner) - words + 1)
    sums = np.zeros(room, dtype=np.uint64)
    for j in range(words):
        sums += found.hashes[j : j + room] * weights[j]
    inside = owner[:room] == owner[words - 1 : words - 1 + room]
    values, owners = sums[inside], owner[:room][inside]
    short = np.flatnonzero((counts > 0) & (counts < words))
    whole = [np.sum(found.of(i) * weights[: counts[i]], dtype=np.uint64) + np.uint64(counts[i]) for i in short]
    values = mixed(np.concatenate((values, np.array(whole, dtype=np.uint64))))
    owners = np.concatenate((owners, short.astype(np.uint64)))
    packed = np.sort(owners << np.uint64(HASH_BITS) | values & HASH_MASK)
    packed = packed[np.concatenate(([True], packed[1:] != packed[:-1]))] if len(packed) else packed
    starts = np.searchsorted(packed, np.arange(len(texts), dtype=np.uint64) << np.uint64(HASH_BITS))
    return packed & HASH_MASK, np.append(starts, len(packed))


def most_different(a: int, b: int, percent: int) -> int:
    """How many shingles two sets of these sizes may not share and still be similar."""
    return (a + b) * (100 - percent) // (100 + percent)


@lru_cache(maxsize=8)
def size_bands(percent: int) -> list[int]:
    """Lower ends of the size bands; similar sets lie in one band or in neighbouring ones."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges


@lru_cache(maxsize=1 << 12)
def band_parts(band: int, percent: int) -> int:
    """Parts per set in a band: few, so that a part holds many shingles, yet enough.

    Every set must fill more parts than may differ. The number is the smallest
    for which a set fails to do so with a chance below 2**-50.
    """
    low, high = size_bands(percent)[band], size_bands(percent)[band + 1] - 1
    differ = most_different(high, high * 100 // percent, percent)
    parts = differ + 2
    while True:
        ways = math.lgamma(parts + 1) - math.lgamma(differ + 1) - math.lgamma(parts - differ + 1)
        if ways + low * math.log(max(differ, 1) / parts) < -50 * math.log(2):
            return parts
        parts += 1 + parts // 16


def _roles(size: int, percent: int) -> list[tuple[int, int]]:
    """Bands in which a set of this size looks for partners, with the parts that may differ there."""
    band = bisect_right(size_bands(percent), size) - 1
    own = most_different(size, size * 100 // percent, percent)
    below = most_different(size, size_bands(percent)[band] - 1, percent)
    return [(band, own)] * (own > 0) + [(band - 1, below)] * (band > 0 and below > 0)


def part_keys(values: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of one set (its sorted hashes): similar sets share at least one."""
    keys = []
    spread = mixed(values)
    for band, differ in _roles(len(values), percent):
        parts = band_parts(band, percent)
        part = (values >> np.uint64(HASH_BITS - 32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        folded = np.bitwise_xor.reduceat(spread, starts)[: differ + 1]
        keys.append(mixed(folded + part[starts[: differ + 1]] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def parity_sketch(values: np.ndarray, percent: int) -> bytes:
    """One bit per hash slot, flipped by each shingle; sizes are powers of two, so that sketches fold."""
    bits = 64
    while bits < 16 * most_different(len(values), len(values), percent):
        bits *= 2
    flips = np.bincount((mixed(values + np.uint64(1)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(flips.astype(np.uint8) & 1, bitorder="little").tobytes()


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _shingle_sets(documents: DataFrame, words: int, percent: int) -> DataFrame:
    def describe(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in rows:
            for first, last, texts in text_batches(batch.column("text"), most_bytes=TEXT_BYTES):
                values, starts = shingles(texts, words)
                sizes, nodes, sketches, keys = np.diff(starts), [], [], []
                for i in range(last - first):
                    own = values[starts[i] : starts[i + 1]]
                    node = int(np.sum(mixed(own ^ np.uint64(0x5555)), dtype=np.uint64).view(np.int64)) if len(own) else None
                    new = node is not None and node not in seen
                    seen.add(node)
                    nodes.append(node)
                    sketches.append(parity_sketch(own, percent) if len(own) else b"")
                    keys.append(_signed(part_keys(own, percent)) if new else np.empty(0, np.int64))
                offsets = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[first:last],
                        pa.array(sizes, pa.int64()),
                        pa.array(nodes, pa.int64()),
                        pa.array(sketches, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys))),
                    ],
                    ["doc_id", "n_shingles", "node", "sketch", "keys"],
                )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(describe, "doc_id long, n_shingles long, node long, sketch binary, keys array<long>")


def _buckets(sets: DataFrame) -> DataFrame:
    """Sets that share a key, each beside the smallest of its bucket (the leader)."""
    keys = sets.select(F.explode("keys").alias("key"), "node")
    leader = F.min("node").over(Window.partitionBy("key"))
    return keys.withColumn("leader", leader).where("node <> leader").distinct()


def _described(sets: DataFrame, buckets: DataFrame) -> DataFrame:
    """For each set in a bucket its size and sketch, and the first document that has it."""
    nodes = buckets.select(F.explode(F.array("leader", "node")).alias("node")).distinct()
    rows = semi_join_checked(sets.drop("keys"), stored(nodes, "candidate-nodes"), "node", MAX_BROADCAST_ROWS)
    return rows.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")
    )


def _linked(pairs: DataFrame, known: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar, by counting their common shingles.

    Sketches rule out most pairs before any text is read.
    """
    sketches = known.select("node", F.struct("size", "sketch").alias("set"))
    sides = pairs.distinct().join(sketches.toDF("a", "set_a"), "a").join(sketches.toDF("b", "set_b"), "b")
    columns = ("a", "b", "set_a.size", "set_b.size", "set_a.sketch", "set_b.sketch")
    sides = sides.select(*columns).toDF("a", "b", "size_a", "size_b", "sketch_a", "sketch_b")

    def plausible(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            a, b = (batch.column(c).to_numpy() for c in ("size_a", "size_b"))
            sketches = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())
            apart = np.array([np.bitwise_count(np.bitwise_xor(*folded(pair))).sum() for pair in sketches], np.int64)
            near = apart <= (a + b) * (100 - percent) // (100 + percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    pairs = stored(sides.mapInArrow(plausible, "a long, b long"), "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(known.select("node", "doc_id").join(nodes, "node"), "compared")
    texts = semi_join_checked(
        documents.select(F.col("doc_id").cast("long"), "text"), wanted.select("doc_id"), "doc_id", MAX_BROADCAST_ROWS
    ).join(wanted, "doc_id")
    texts = texts.select("node", "text")
    sides = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return sides.mapInArrow(partial(_similar_pairs, words=words, percent=percent), "a long, b long")


def _similar_pairs(rows: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose texts, text_a and text_b, share enough shingles."""
    for batch in rows:
        same = np.zeros(len(batch), dtype=bool)
        texts = (batch.column(c) for c in ("text_a", "text_b"))
        for first, last, left, right in text_batches(*texts, most_bytes=TEXT_BYTES, most_texts=1024):
            values, starts = shingles(left + right, words)
            for i in range(last - first):
                j = i + last - first
                a, b = values[starts[i] : starts[i + 1]], values[starts[j] : starts[j + 1]]
                common = len(np.intersect1d(a, b, assume_unique=True))
                same[first + i] = 100 * common >= percent * (len(a) + len(b) - common)
        yield batch.select(["a", "b"]).filter(pa.array(same))


def folded(sketches: Sequence[bytes]) -> np.ndarray:
    """Sketches as rows of one matrix; longer ones are folded to the shortest length."""
    width = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, width), axis=0) for x in sketches])


def _pairs_with_other_leaders(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Sets that no link ties to their bucket's first leader's group yet, each beside another member.

    Many members take turns as leaders, the same in buckets with the same members,
    which joins most of what belongs together before all remaining pairs are looked at.
    """
    named = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    turn = F.xxhash64("node", F.pmod("key", F.lit(LEADERS)))
    leaders = named.groupBy("key").agg(F.min(F.struct(turn, "node", "root")).alias("other"))
    pairs = named.join(leaders, "key").where("root <> other.root")
    return pairs.select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b"))


def _unsettled_pairs(buckets: DataFrame, roots: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket that earlier links leave apart and whose sketches allow a link.

    Pairs with the leader have been compared, so only the others matter. Large
    buckets are cut into blocks and compared block by block, each pair of
    blocks in a group of its own, so that no task holds a whole bucket.
    """
    named = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = named.groupBy("key").agg(
        F.count("*").alias("rows"), F.min("root").alias("low_root"), F.max("root").alias("high_root")
    )
    apart = sizes.where("low_root <> high_root").select("key", F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    blocks = (
        named.join(apart, "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("pair", F.struct(F.least("own", "other"), F.greatest("own", "other")))
        .join(known, "node")
        .select(F.xxhash64("key", "pair").alias("group"), "node", "root", "size", "sketch")
    )
    ordered = blocks.repartition("group").sortWithinPartitions("group", "size")
    return ordered.mapInArrow(partial(_close_pairs, percent=percent), "a long, b long").distinct()


def _close_pairs(rows: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of each group with different roots and few enough differing sketch bits."""
    rest: pa.Table | None = None
    for batch in rows:
        block = pa.Table.from_batches([batch])
        block = pa.concat_tables([rest, block]) if rest is not None else block
        group = block.column("group").to_numpy()
        if not len(group):
            continue
        last = int(np.searchsorted(group, group[-1]))
        rest = block.slice(last)
        yield from _pairs_of_groups(block.slice(0, last), percent)
    if rest is not None:
        yield from _pairs_of_groups(rest, percent)


def _pairs_of_groups(block: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    group, node, root, size = (block.column(c).to_numpy() for c in ("group", "node", "root", "size"))
    sketches = block.column("sketch").to_pylist()
    edges = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True]))) if len(group) else [0]
    for first, last in zip(edges[:-1], edges[1:]):
        found, bits = [], folded(sketches[first:last])
        for i in range(first, last - 1):
            others = np.arange(i + 1, last)
            others = others[(root[i + 1 : last] != root[i]) & (100 * size[i] >= percent * size[i + 1 : last])]
            if len(others):
                apart = np.bitwise_count(bits[others - first] ^ bits[i - first]).sum(axis=1, dtype=np.int64)
                others = others[apart <= (size[i] + size[others]) * (100 - percent) // (100 + percent)]
                found.append(np.stack([np.full(len(others), node[i]), node[others]]))
        if found:
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(table(spark, folder, "documents"), words=4, percent=85)
