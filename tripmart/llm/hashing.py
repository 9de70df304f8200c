"""Word hashes of whole text batches, computed with numpy instead of word by word.

A word's hash is a polynomial over its bytes modulo 2**64, taken from running sums, so the cost
is a few array operations per batch whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
WHITE_SPACE = b" \t\n\v\f\r"


def _byte_kinds(word: bytes, other: bytes) -> np.ndarray:
    kinds = np.ones(256, dtype=np.int8)
    kinds[list(range(128))] = 2
    kinds[list(word)] = 1
    kinds[list(other)] = 0
    return kinds


LETTERS = bytes(b for b in range(128) if chr(b).isalnum())
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
#: Runs of anything but ASCII white space.
SPACED = _byte_kinds(bytes(b for b in range(128)), WHITE_SPACE)
#: Runs of letters, digits and non-ASCII characters; all else separates them.
LETTERED = _byte_kinds(LETTERS, bytes(b for b in range(128) if b not in LETTERS))
#: The same runs, and runs of punctuation as words of their own.
PUNCTUATED = _byte_kinds(LETTERS, WHITE_SPACE)


@dataclass(frozen=True)
class Words:
    """Hashes of the words of a batch; document i owns hashes[starts[i]:starts[i + 1]]."""

    hashes: np.ndarray
    starts: np.ndarray

    def of(self, document: int) -> np.ndarray:
        return self.hashes[self.starts[document] : self.starts[document + 1]]


@lru_cache(maxsize=2)
def byte_values(lower: bool) -> np.ndarray:
    """One fixed 64-bit number per byte; with lower, A-Z count as a-z."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=4)
def powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[bytes], lower: bool = True, kinds: np.ndarray = SPACED) -> Words:
    """Hash every word of every text; a text without words owns an empty range.

    A word is a longest run of bytes of one kind; bytes of kind 0 belong to none.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    kind = kinds[data]
    edges = np.concatenate(([0], np.flatnonzero(kind[1:] != kind[:-1]) + 1, [len(data)]))
    inside = kind[edges[:-1]] != 0
    begin, end = edges[:-1][inside], edges[1:][inside]
    room = 1 << int(len(data)).bit_length()
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(byte_values(lower)[data] * powers(BASE, room)[: len(data)], out=sums[1:])
    hashes = mixed((sums[end] - sums[begin]) * powers(BASE_INVERSE, room)[begin])
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(text) + 1 for text in texts], out=offsets[1:])
    return Words(hashes, np.searchsorted(begin, offsets))


def batches(texts: list[bytes], most_bytes: int = 1 << 20, most_texts: int = 2048):
    """Cut a list of texts into ranges (first, last) within both limits, one text at least."""
    return _ranges([len(text) for text in texts], most_bytes, most_texts)


def text_batches(
    *columns: pa.Array, most_bytes: int = 1 << 20, most_texts: int = 2048
) -> Iterator[tuple[int, int, *tuple[list[bytes], ...]]]:
    """Ranges (first, last) as from batches, each with its texts in UTF-8, one list per column.

    Null counts as empty. The texts of several columns count together. Only one
    range at a time is copied out of the columns, however long they are.
    """
    columns = [column.cast(pa.binary()) for column in columns]
    sizes = sum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False) for column in columns)
    for first, last in _ranges(sizes.tolist(), most_bytes, most_texts):
        yield first, last, *(column[first:last].fill_null(b"").to_pylist() for column in columns)


def _ranges(sizes: list[int], most_bytes: int, most_texts: int) -> Iterator[tuple[int, int]]:
    first = total = 0
    for last, size in enumerate(sizes):
        if last > first and (total + size > most_bytes or last - first == most_texts):
            yield first, last
            first, total = last, 0
        total += size + 1
    if first < len(sizes):
        yield first, len(sizes)
