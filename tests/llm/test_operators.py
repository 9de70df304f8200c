"""Corpus operators against brute force, round trips and held-out labels, odd rows included.

All texts, credentials among them, are made up for the tests.
"""

from __future__ import annotations

import pickle
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tripmart.llm import quality, toxicity
from tripmart.llm.byte_bpe import PIECES, default_rank_file, encode_documents, read_ranks
from tripmart.llm.decontaminate import find_passages
from tripmart.llm.jaccard_join import _similar_pairs, similar_groups
from tripmart.llm.line_templates import drop_recurring_lines
from tripmart.llm.nearest import Forest, nearest_neighbours
from tripmart.llm.secret_scan import find_secrets
from tripmart.llm.sharding import shard_documents
from tripmart.llm.warc import archive, frames, parsed, read_archives, record, write_archives
from tripmart.session import run_folder

WORDS = [f"{a}{b}" for a in ("lor", "ip", "dol", "sit", "am", "con") for b in ("em", "sum", "or", "et", "sec", "tur")]


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, a shared passage, empty and long texts, repeated rows and clashing column names."""
    base, passage = prose(1, 200), prose(2, 60)
    near = base.split()
    near[100] = "changed"
    texts = [base, base, " ".join(near), "", None, "one two", "one two", " \n\t", prose(3, 20_000), "é" * 5000]
    texts += [f"{prose(10 + i, 150)}\n{passage}\n{prose(40 + i, 150)}" for i in range(4)]
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)] + [(13, texts[13], 1, "x"), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int, node string").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def test_secrets_match_regular_expressions(spark):
    assign = r"(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
    parts = ["token", "Secret", "api_key", "AKIA", "0123456789abcdef", ":", "=", " ", "'", "é", "Z9", "abcdefgh", "\n"]
    chosen = random.Random(5)
    texts = ["".join(chosen.choice(parts) for _ in range(chosen.randint(0, 14))) for _ in range(3000)] + [None]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        want = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[1]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        kinds = ("assign", "access", "hex")
        assert [(s.kind, s.start, s.end) for s in row.secrets] == [(kinds[k], a, b) for a, k, b in sorted(want)]


def test_recurring_passages_go_but_once(documents, nothing):
    kept = {r.doc_id: r.text for r in drop_recurring_lines(documents).collect()}
    passage = prose(2, 60)
    assert [i for i, text in kept.items() if text and passage in text] == [10]
    assert kept[1] == prose(1, 200) and kept[4] is None and len(kept[8].split()) == 20_000
    assert drop_recurring_lines(nothing).count() == 0


def test_variable_fields_are_one_template(spark):
    lines = ["Order 17 was sent to you on May 3 by post", "Order 99 was sent to you on May 8 by post"]
    rows = [(i, f"{prose(60 + i, 40)}\n{line}") for i, line in enumerate(lines)]
    kept = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.dropped_lines) for r in kept) == [(0, 0), (1, 1)]


def test_words_are_variable_only_if_they_take_many_values(spark):
    names = ["anna", "ben", "carl", "dora", "emil", "fay", "gus", "hal", "ida", "jon", "kim", "lea"]
    log = [f"The user called {name} has left the room by the back door." for name in names]
    facts = ["The capital of France is Paris today.", "The capital of France is Rome today.", "The capital of France is Lyon today."]
    rows = [(i, f"{prose(300 + i, 30)}\n{line}") for i, line in enumerate(log + facts)]
    kept = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in kept if r.dropped_lines} == set(range(1, len(log)))
    assert all(r.text == rows[r.doc_id][1].split("\n")[0] for r in kept if r.dropped_lines)


def test_recurring_lines_match_brute_force(spark):
    chosen = random.Random(8)
    shared = [prose(400 + i, 6) for i in range(40)]
    texts = ["\n".join(chosen.choice([chosen.choice(shared), prose(chosen.randrange(10**6), 7), "", "a b"]) for _ in range(30)) for _ in range(60)]
    documents = spark.createDataFrame([(i, t, len(t), 7, 8) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int, places int, source int")
    seen, want = {}, {}
    for i, text in enumerate(texts):
        want[i] = "\n".join(line for line in text.split("\n") if line in ("", "a b") or seen.setdefault(line, i) == i)
    got = drop_recurring_lines(documents).collect()
    short = {i: [line for line in text.split("\n") if line != "a b"] for i, text in want.items()}
    assert {r.doc_id: [line for line in r.text.split("\n") if line != "a b"] for r in got} == short
    assert all(r.n_chars == len(r.text) and (r.places, r.source) == (7, 8) for r in got)


def test_copies_of_boilerplate_lose_the_same_lines(spark):
    lines = [prose(200 + i, 12) for i in range(6)]
    texts = ["\n".join(lines[:3]), "\n".join(lines[3:]), "\n".join(lines), "\n".join([*lines, prose(210, 6)])]
    rows = spark.createDataFrame(list(enumerate([*texts, texts[3]])), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in drop_recurring_lines(rows).collect()}
    assert kept == {0: texts[0], 1: texts[1], 2: "", 3: prose(210, 6), 4: prose(210, 6)}


def test_passages_recur_within_lines(spark):
    passage = f"{prose(220, 9)}. Yes. {prose(221, 8)}! No."
    texts = [f"{prose(230 + i, 7)}. {passage} {prose(240 + i, 7)}.\nYes. {prose(250 + i, 7)}" for i in range(3)]
    kept = drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in kept} == {i: t.replace(f"{passage} ", "") if i else t for i, t in enumerate(texts)}


def test_shards_are_gapless_and_even(documents, nothing):
    rows = shard_documents(documents, 3).collect()
    assert len(rows) == documents.count() and "node" in rows[0].asDict()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in rows if r.text == "one two"}) == 1
    assert shard_documents(nothing).count() == 0


@pytest.mark.parametrize("common", [0, 1000, 4000])
def test_shards_are_even_beside_a_common_text(spark, common):
    texts = [f"text number {i}" for i in range(8000)] + ["a very common text"] * common
    rows = spark.createDataFrame([(i, text, 5, 6) for i, text in enumerate(texts)], "doc_id long, text string, size int, group int")
    got = shard_documents(rows).collect()
    sizes = Counter()
    for row in got:
        sizes[row.shard] += len(row.text) + 8
    (largest, size), *others = sizes.most_common()
    assert sorted(sizes) == list(range(24)) and all((r.size, r.group) == (5, 6) for r in got)
    assert min(n for _, n in others) > 0.95 * max(n for _, n in others)
    # No cut can do better than the mean, or than the common text alone.
    assert size <= max(26 * common, sum(sizes.values()) / 24) * 1.02


def test_the_quality_model_is_the_same_however_rows_are_partitioned(spark):
    rows = [(i, prose(2000 + i, 40) + (" ,,; ??" if i % 3 == 0 else "")) for i in range(500)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(500)], "doc_id long, quality int")
    one, other = (quality.fit(texts.repartition(n), labels) for n in (1, 13))
    assert np.allclose(one, other) and np.abs(one).max() > 0


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, words, percent):
    chosen, texts = random.Random(9), [None, "", " ", "a b", "A  b"]
    for group in range(25):
        text = prose(100 + group, chosen.choice([5, 12, 40, 150]))
        for _ in range(8):
            edited = text.split()
            for _ in range(chosen.randint(0, 4)):
                edited[chosen.randrange(len(edited))] = "new"
            texts.append(" ".join(edited))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(rows, words, percent).collect()}
    split = [(text or "").lower().split() for text in texts]
    sets = [{tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set() for w in split]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_long_batches_of_pairs_are_compared_in_little_memory():
    text, other = prose(1, 4_000), prose(2, 4_000)
    rows = [list(range(2_000)), list(range(2_000)), [text] * 2_000, [text, other] * 1_000]
    batch = pa.RecordBatch.from_arrays([*map(pa.array, rows)], ["a", "b", "text_a", "text_b"])
    tracemalloc.start()
    try:
        found = pa.Table.from_batches(_similar_pairs(iter([batch]), words=5, percent=80))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.column("a").to_pylist() == list(range(0, 2_000, 2))
    assert peak < batch.nbytes  # the texts alone would take as much if all were copied at once


def test_benchmark_passages_are_found_with_edits(spark, documents, nothing):
    item = prose(77, 30)
    edited = item.upper().replace("DOLOR", "DOLAR", 1).replace(" ", ",  ", 2)
    rows = spark.createDataFrame([(1, f"é {prose(78, 99)} {edited} end"), (2, prose(79, 300)), (3, None)], documents.select("doc_id", "text").schema)
    benchmark = spark.createDataFrame([(5, item), (6, "short"), (7, None)], "item_id long, text string")
    (found,) = find_passages(rows, benchmark).collect()
    assert (found.doc_id, found.item_id) == (1, 5) and found.edits <= 2
    assert find_passages(nothing, benchmark).count() == find_passages(rows, benchmark.limit(0)).count() == 0


def least_edits(item: str, text: str) -> int:
    """The fewest changed, added or missing letters that turn some part of the text into the item."""
    costs = [0] * (len(text) + 1)
    for row, letter in enumerate(item, 1):
        before, costs[0] = costs[0], row
        for i, other in enumerate(text, 1):
            before, costs[i] = costs[i], min(before + (letter != other), costs[i] + 1, costs[i - 1] + 1)
    return min(costs)


def test_benchmark_search_matches_brute_force(spark):
    chosen = random.Random(5)
    items = [prose(200 + i, chosen.choice([1, 2, 3, 8, 15])) for i in range(20)] + [prose(200, 8), "dolor", "ß", "?!", ""]
    texts = ["", "dolor", "the ß", "odolor"]
    for i in range(40):
        letters = list(chosen.choice(items))
        for _ in range(chosen.randint(0, 5)):
            letters.insert(chosen.randint(0, len(letters)), "x")
        texts.append(f"{prose(300 + i, chosen.randint(0, 12))} {''.join(letters)}. {prose(400 + i, 5)}")

    def plain(text: str) -> str:
        # One sign per byte, as the search counts edits in bytes.
        return " ".join(["", *re.findall(r"[a-z0-9\x80-\xff]+", text.lower().encode().decode("latin-1")), ""])

    want = set()
    for number, item in enumerate(map(plain, items)):
        most = min(int(len(item) * 0.06), (len(item) - 10) // 10) if len(item) >= 24 else 0
        for place, text in enumerate(map(plain, texts)):
            edits = least_edits(item, text) if item.strip() else most + 1
            if edits <= most:
                want.add((place, number, edits))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_passages(rows, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == want and len(found) == len(want) > 40
    short = next(r for r in found if (r.doc_id, items[r.item_id]) == (2, "ß"))
    assert (short.start, short.end) == (4, 5)


def test_neighbours_of_every_length(spark):
    rows = [(i, [float(i), 1.0]) for i in range(12)] + [(i, [float(i), 1.0, 2.0]) for i in range(20, 23)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(2)
    asked = spark.createDataFrame([(0, [0.0, 1.0]), (20, [20.0, 1.0, 2.0]), (50, [1.0])], vectors.schema)
    found = sorted(map(tuple, nearest_neighbours(vectors, asked, count=3).collect()))
    assert found == [(0, 1, 1, 1.0), (0, 2, 2, 2.0), (0, 3, 3, 3.0), (20, 1, 21, 1.0), (20, 2, 22, 2.0)]
    assert nearest_neighbours(vectors, asked.where("vec_id = 50")).count() == 0
    assert nearest_neighbours(vectors.limit(0), asked).count() == nearest_neighbours(vectors, asked.limit(0)).count() == 0


def test_neighbours(spark):
    points = np.random.default_rng(1).standard_normal((300, 8))
    rows = [(i, list(map(float, p))) for i, p in enumerate(points)]
    rows += [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8), (304, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect()
    for query in (0, 100, 200):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        want = [int(i) for i in np.argsort(distance) if i != query][:10]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == want
    assert len(got) == 30


def test_forest_recall():
    random_ = np.random.default_rng(2)
    centers = random_.standard_normal((200, 32))
    points = centers[random_.integers(0, 200, 20_000)] + 0.3 * random_.standard_normal((20_000, 32))
    hits = 0
    for query, (found, distance) in zip(range(50), Forest(points).nearest(points[:50], 6_000)):
        want = np.argsort(((points - points[query]) ** 2).sum(axis=1))[:10]
        hits += len(set(want) & set(found[np.argsort(distance)[:10]]))
    assert hits >= 450


def test_tokens_equal_the_reference_encoder(spark, documents):
    with open(default_rank_file(), encoding="ascii") as file:
        ranks = read_ranks(file.read())
    encoder = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    for row in encode_documents(documents, default_rank_file()).collect():
        assert row.ids == encoder.encode_ordinary(row.text or "") and bytes(row.decoded) == (row.text or "").encode()


def test_archives_round_trip(spark):
    page = "<p>" + prose(4, 400)
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "u", "tiny"), (4, "u", "tiny"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = {r.page_id: r for r in read_archives(write_archives(pages, run_folder(spark, "warc"))).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in read.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)
    }
    assert bytes(read[2].payload).decode() == page and read[1].payload_bytes == len(page)


def test_damaged_records_are_refused():
    data = [record(i, "u", prose(i, 300).encode(), "0" * 40, None, "2024-01-01T00:00:00Z") for i in range(40)]
    assert list(frames(archive(data))) == data
    with pytest.raises(ValueError):
        parsed(data[0])  # its digest isn't that of the payload
    with pytest.raises(ValueError):
        list(frames(archive(data)[:-5]))


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_tell_held_out_texts_apart(spark, nothing, module, label):
    marked = {"toxic": 1, "quality": 0}[label]
    rows = [(i, prose(1000 + i, 60) + (" vilestword grubby %%% vilestword" if i % 4 == 0 else "")) for i in range(600)]
    texts = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, marked if i % 4 == 0 else 1 - marked) for i in range(400)], f"doc_id long, {label} int")
    model = module.fit(texts, labels)
    scores = {r.doc_id: r.score for r in module.with_score(texts, model).collect()}
    right = [(scores[i] >= 0.5) == ((i % 4 == 0) == bool(marked)) for i in range(400, 600)]
    assert np.mean(right) > 0.95 and all(0 <= s <= 1 for s in scores.values())
    assert module.with_score(nothing, module.fit(nothing, labels.limit(0))).count() == 0


def test_strings_of_a_large_vocabulary_are_counted_apart(spark):
    chosen = random.Random(12)
    texts = [" ".join("".join(chosen.choices("abcdefghijklmnop", k=9)) for _ in range(2000)) for _ in range(30)]
    strings = [{word[max(0, i - 7) : i + 1] for word in text.split() for i in range(9)} for text in texts]
    want = Counter(string for found in strings for string in found)
    keys, starts = toxicity.string_keys([string.encode() for string in want])
    keys = keys[starts[1:] - 1]
    known = toxicity.KnownStrings(keys[::2])
    counts, every = toxicity.document_frequencies(spark.createDataFrame([(t,) for t in texts], "text string"), known)
    assert counts[known.slots(keys[::2])].tolist() == list(want.values())[::2]
    assert every == sum(want.values()) and not counts[known.slots(keys[1::2])].any()
    assert np.array_equal(pickle.loads(pickle.dumps(known)).keys, known.keys)
