"""What the corpus queries return, column by column, for a small folder with odd rows.

All texts and pages, credentials among them, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest
import tiktoken

from tests.llm.test_operators import prose
from tripmart.llm import byte_bpe, nearest, quality, secret_scan, sharding, toxicity, warc
from tripmart.session import run_folder

KEY = "AKIA" + "Q7" * 9
SECRETS = [
    f"Password = 'abcdefgh12345' and token:short, api_key={KEY}",
    f"é {KEY} 0123456789abcdef0123 secret: {'f' * 20} é",
    "passwd=aaaaaaaaaaaa passwd=bbbbbbbbbbbb",
]
BASE = [
    ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]+)", 16),
]


@pytest.fixture(scope="module")
def folder(spark):
    place = run_folder(spark, "small-corpus")
    texts = [None, "", "", "one", "one", "é ß 漢字 \n\t", *SECRETS, *(prose(i, 30 + i) for i in range(30)), prose(1, 31), "x" * 30_000]
    documents = [(i * 3, text, "de", "web", len(text or "")) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(documents, schema).repartition(3).write.parquet(f"{place}/documents.parquet")
    labels = [(i, n % 2, n % 3 % 2) for n, (i, *_) in enumerate(documents[:30])] + [(999, 1, 1), (6, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{place}/labels.parquet")
    html = [None, "", "same", "same", "é" * 499, "é" * 500, "é" * 500, "é" * 500, "z" * 1000, "<p>" * 9000]
    pages = [(i, f"http://host/{i}" if i % 2 else None, text) for i, text in enumerate(html)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{place}/pages.parquet")
    return place


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_secret_digest(spark, folder, texts):
    rows = secret_scan.secret_digest(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            (match.start(), order, kind, match.end())
            for order, (kind, pattern, least) in enumerate(BASE)
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if len(match[1]) >= least
        ]
        counts = [sum(kind == span[2] for span in spans) for kind, *_ in BASE]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)))
        assert {f"{kind}:{start}:{end}" for start, _, kind, end in spans} <= set(row.spans.split(","))


def test_token_digest(spark, folder, texts):
    with open(byte_bpe.default_rank_file(), encoding="ascii") as file:
        ranks = byte_bpe.read_ranks(file.read())
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.token_digest(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = encoder.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha256(",".join(map(str, ids))), sha256(text))


def test_shard_digest(spark, folder, texts):
    rows = sharding.shard_digest(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots, shards = defaultdict(list), defaultdict(set)
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots[row.shard].append(row.slot)
        shards[data].add(row.shard)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(same) == 1 for same in shards.values())


@pytest.mark.parametrize("scores, least", [(toxicity.toxicity_scores, 0.5), (quality.quality_scores, 0.3)])
def test_scores(spark, folder, texts, scores, least):
    rows = scores(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= least)


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    latest = {data: page for page, data in sorted(pages.items()) if len(data) >= 1000}
    want = []
    for page, data in sorted(pages.items()):
        first = latest.get(data, page)
        kind, target = ("response", None) if first == page else ("revisit", first)
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), kind, target))
    assert sorted(map(tuple, warc.archived_pages(spark, folder).collect())) == want


def test_embedding_neighbours(spark):
    place = run_folder(spark, "small-vectors")
    rows = [(i, [float(i % 7), float(i), 1.0]) for i in range(205)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{place}/embeddings.parquet")
    want = []
    for query in (0, 100, 200):
        near = sorted((sum((a - b) ** 2 for a, b in zip(v, rows[query][1])) ** 0.5, i) for i, v in rows if i != query)
        want += [(query, rank, i, distance) for rank, (distance, i) in enumerate(near[:10], 1)]
    assert sorted(map(tuple, nearest.embedding_neighbours(spark, place).collect())) == want


def test_token_columns_of_any_name_survive(spark):
    rows = spark.createDataFrame([(1, "one two", 7, 8, 9)], "doc_id int, text string, _coded int, coded int, row int")
    (found,) = byte_bpe.encode_documents(rows, byte_bpe.default_rank_file()).collect()
    assert (found["_coded"], found["coded"], found["row"], bytes(found.decoded)) == (7, 8, 9, b"one two")
