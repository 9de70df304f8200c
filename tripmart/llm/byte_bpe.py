"""Byte-level BPE encoding in linear time, and decoding.

Merging the best pair again and again is slow on long pieces. An encoding is the
one that merging gives exactly when each two neighbouring tokens, joined and
merged anew, come out as the same two tokens. So the encoder takes the longest
token that fits its left neighbour in this sense, steps back where none does, and
remembers which neighbours fit.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.hashing import text_batches
from tripmart.llm.tables import table

#: How text is split into pieces that are encoded on their own; \s is Unicode's White_Space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
MOST_REMEMBERED = 400_000
NEVER = 1 << 60


@lru_cache(maxsize=1)
def split_pattern() -> re.Pattern:
    """PIECES with its Unicode classes written out as ranges, which the standard library matches faster."""
    astral = chr(0x10000)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))

    def members(name: str) -> tuple[str, str]:
        """The ranges of a class below and above 0x10000, where the standard library is slower."""
        runs = [r for half in everything.split(astral) for r in regex.findall(rf"\p{{{name}}}+", half)]
        runs += [astral] if name == "L" else []
        return tuple("".join(f"{r[0]}-{r[-1]}" for r in runs if (r[0] >= astral) == high) for high in (False, True))

    def some(name: str) -> str:
        low, high = members(name)
        return f"(?:[{low}]+|(?=[{astral}-\U0010ffff])[{high}]+)+"

    letters, numbers = some("L"), some("N")
    space, visible = f"[{WHITE_SPACE}]", f"[^{WHITE_SPACE}]"
    other = f"[^{WHITE_SPACE}{''.join(members('L') + members('N'))}]"
    endings = "'s|'t|'re|'ve|'m|'ll|'d"
    return re.compile(f"{endings}| ?{letters}| ?{numbers}| ?{other}+|{space}+(?!{visible})|{space}+")


class Codec:
    """Encoder and decoder for one vocabulary of (token bytes, rank); ranks are the token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = split_pattern().findall
        self.fits: dict[int, bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.automaton = ahocorasick.Automaton()
        self.heads: dict[int, list[tuple[bytes, int]]] = {}
        self.tails: dict[int, list[tuple[bytes, int]]] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: len(item[0])):
            *_, before = self.merges(token)
            if b"".join(before) in ranks and len(before) <= 2:  # others never come out of merging
                self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
                self.heads[rank] = [(token, NEVER), *self._within(self.heads, before[0], token)]
                self.tails[rank] = [(token, NEVER), *self._within(self.tails, before[-1], token)]
        self.automaton.make_automaton()

    def _within(self, ends: dict[int, list[tuple[bytes, int]]], part: bytes, token: bytes) -> list[tuple[bytes, int]]:
        """The parts at one end of a token, each with the rank of the merge that takes it in."""
        if part == token:
            return []
        return [(part, self.ranks[token]), *ends[self.ranks[part]][1:]]

    def merges(self, piece: bytes) -> Iterator[list[bytes]]:
        """The parts before each merge of the neighbours with the lowest rank; the last are one or two.

        A piece that merging can't make whole ends with more parts, or with none that is a token.
        """
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while True:
            yield parts
            if len(parts) <= 2:
                return
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]

    def fit(self, left: int, right: int) -> bool:
        """Whether merging keeps these two tokens apart and whole.

        It doesn't if some part at the end of the left one and some part at the start
        of the right one merge before either is taken into its own token; of equal
        ranks the merge further left comes first.
        """
        pair = left << 32 | right
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) >= MOST_REMEMBERED:
                self.fits.clear()
            get = self.ranks.get
            known = self.fits[pair] = not any(
                (rank := get(a + b, NEVER)) < taken_a and rank <= taken_b and rank < NEVER
                for a, taken_a in self.tails[left]
                for b, taken_b in self.heads[right]
            )
        return known

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """The token ids of one piece."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        starting: list[list[tuple[int, int]]] = [[] for _ in piece]  # (length - 1, token), longest last
        for end, match in self.automaton.iter(piece.decode("latin-1")):
            starting[end - match[0]].append(match)
        found: list[int] = []
        place, size, fit = 0, len(piece), self.fit
        while place < size:  # nearly always the longest token that fits leads to the end
            for more, rank in reversed(starting[place]):
                if not found or fit(found[-1], rank):
                    found.append(rank)
                    place += more + 1
                    break
            else:
                return self._stepping_back(starting)
        return tuple(found)

    def _stepping_back(self, starting: list[list[tuple[int, int]]]) -> tuple[int, ...]:
        """As encode_piece, trying shorter tokens where the longest ones lead nowhere."""
        found: list[int] = []
        places, tried = [0], [len(starting[0])]  # tried: how many tokens are left to try at each place
        dead = bytearray(len(starting) + 1)  # places from which the rest can't be encoded
        while places[-1] < len(starting):
            place = places[-1]
            while tried[-1]:
                tried[-1] -= 1
                more, rank = starting[place][tried[-1]]
                after = place + more + 1
                if not dead[after] and (not found or self.fit(found[-1], rank)):
                    found.append(rank)
                    places.append(after)
                    tried.append(len(starting[after]) if after < len(starting) else 0)
                    break
            else:
                dead[place] = 1
                places.pop()
                tried.pop()
                found.pop()
        return tuple(found)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text, without special tokens."""
        ids: list[int] = []
        known = self.pieces
        for piece in self.split(text):
            found = known.get(piece)
            if found is None:
                found = self.encode_piece(piece.encode())
                if len(known) >= MOST_REMEMBERED:
                    known.clear()
                if len(piece) < 64:
                    known[piece] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(content: str) -> dict[bytes, int]:
    """Ranks from the text of a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines())}


class RankFile:
    """The text of a rank file, with the codec that is built from it when first asked for.

    As a broadcast value it lives in a worker just as long as tasks encode, and the
    codec, which takes some 100 MB with what it remembers, goes with it.
    """

    def __init__(self, content: str):
        self.content = content

    @cached_property
    def codec(self) -> Codec:
        return Codec(read_ranks(self.content))


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """Add to each document ids, its token ids, and decoded, the bytes that the ids stand for.

    rank_file is read where the session runs, so workers need no copy of it. Null
    texts are read as empty, and empty texts have no ids. Other columns and repeated
    rows stay as they are, except for columns named ids or decoded, which are replaced.
    """
    with open(rank_file, encoding="ascii") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(RankFile(file.read()))

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ranks.value.codec
        for column in columns:
            for _, _, texts in text_batches(column):  # the ids of a whole column would take many times its size
                ids = [bpe.encode(text.decode()) for text in texts]
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.list_(pa.int32())), pa.array(map(bpe.decode, ids), pa.binary())], ["ids", "decoded"]
                )

    coded = F.arrow_udf(encode, "ids array<int>, decoded binary")
    row = F.struct("*").alias("row")
    return documents.drop("ids", "decoded").select(row, coded(F.col("text").cast("string")).alias("coded")).select("row.*", "coded.*")


def default_rank_file() -> str:
    """The multilingual vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of tokens and digests of its token ids and of the text decoded from them."""
    coded = encode_documents(table(spark, folder, "documents").select("doc_id", "text"), default_rank_file())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
