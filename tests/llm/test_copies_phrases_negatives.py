"""Exact copies, phrases and hard negatives against SQL and brute force, odd rows included.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.conftest import check_against_sql, duck_connection
from tripmart.llm import exact_copies, hard_negatives, phrases


def test_copy_groups_match_sql(spark, small_dir):
    found = exact_copies.exact_copy_digest(spark, small_dir)
    check_against_sql(found, duck_connection(small_dir), exact_copies.COPY_GROUPS_SQL)


def test_frequent_and_rare_copies(spark):
    texts = ["often"] * 400 + [f"rare {i // 3}" for i in range(600)] + ["", None]
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)] + [(None, "often", "x", "y"), (None, "alone", "x", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, key string, digest string").repartition(5)
    digests = documents.select("doc_id", exact_copies.text_digest().alias("digest"))
    frequent = exact_copies.frequent_texts(digests, 0.1).collect()
    assert (399, 401) in {(r.keep_id, r.group_size) for r in frequent} and len(frequent) <= 10
    for share in (0.1, 0.001):  # the same result, whether the summary names some texts or all
        kept = exact_copies.drop_exact_copies(documents, share)
        assert kept.columns == documents.columns
        want = [(399, "often")] + [(3 * i + 402, f"rare {i}") for i in range(200)] + [(1001, None), (None, "alone")]
        assert {(r.doc_id, r.text) for r in kept.collect()} == set(want) and kept.count() == len(want)
    assert exact_copies.drop_exact_copies(documents.limit(0)).count() == 0


def best_phrases(documents, least, best):
    """Collocations counted one by one."""
    found, sizes = {}, Counter()
    for _, text, lang in documents:
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \\t]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 5):
                runs = Counter(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
                found.setdefault(lang or "und", Counter()).update(runs)
    out = []
    for lang, counts in found.items():
        likely = {run: a for run, a in counts.items() if len(run) > 1 and a >= least}
        inner = {
            run[i : i + k]
            for run, a in likely.items() for k in range(2, len(run)) for i in range(len(run) - k + 1)
            if 100 * a >= 80 * counts[run[i : i + k]]
        }
        scored = []
        for run, a in likely.items():
            score, k = min((2_000_000 * a // (counts[run[:k]] + counts[run[k:]]), k) for k in range(1, len(run)))
            if run not in inner:
                scored.append((-score, -a, " ".join(run), counts[run[:k]], counts[run[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase, -a, l, r, sizes[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def sayings():
    chosen = random.Random(3)
    words = ["New", "york", "city", "of", "the", "é", "a", "B", "state", "x-1"]
    joins = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", ":"]
    texts = ["".join(chosen.choice(words) + chosen.choice(joins) for _ in range(chosen.randint(0, 60))) for _ in range(300)]
    texts += ["new york city. " * 40, None, "", " \t ", ".", "new york city " * 3000]
    return [(i, text, chosen.choice(["en", "fr", None])) for i, text in enumerate(texts)]


@pytest.mark.parametrize("bits", [64, 5])
def test_phrases_match_brute_force(spark, sayings, bits):
    documents = spark.createDataFrame(sayings, "doc_id long, text string, lang string").repartition(4)
    got = phrases.collocations(documents, least=8, best=40, bits=bits).collect()
    assert sorted(map(tuple, got)) == best_phrases(sayings, 8, 40)


def test_phrases_of_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert phrases.collocations(nothing).count() == 0


def test_long_texts_are_cut_between_pieces():
    text = b"one two, three four. five" * 9 + b"six seven eight nine ten eleven twelve; end"
    parts = list(phrases.segments(text, 30))
    assert b"".join(parts) == text and all(part[-1:] in b".,;" for part in parts[:-1]) and len(parts) > 9
    assert list(phrases.segments(b"a b " * 20, 30)) == [b"a b " * 20]


def all_negatives(rows, anchors, positives, negatives, low, high):
    """Hard negatives from all products."""
    out = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-int(np.dot(v, vector)), i, l) for i, l, v in rows if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, i) for s, i, l in scored if l != label and low * -score <= 100 * -s <= high * -score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("size, scale", [(6, 40), (3, 5e8)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, size, scale):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 30)
    random_ = np.random.default_rng(4)
    centers = random_.standard_normal((5, size))
    labels = random_.integers(0, 5, 3000)
    points = np.floor((centers[labels] + 0.6 * random_.standard_normal((3000, size))) * random_.uniform(0.2, 2, (3000, 1)) * scale / 4)
    points[50:60] = points[50]  # ties
    rows = [(i, int(l), [int(x) for x in p]) for i, (l, p) in enumerate(zip(labels, points))]
    rows += [(3000, 1, [0] * size), (3001, 2, []), (3002, 2, []), (3003, 3, []), (3004, 1, [5] * (size + 1))]
    vectors = spark.createDataFrame(rows, "vec_id long, label long, vector array<long>").repartition(3)
    asked = vectors.where("vec_id % 50 = 0 or vec_id > 3000")
    got = hard_negatives.mine_hard_negatives(vectors, asked).collect()
    anchors = {i for i, _, _ in rows if i % 50 == 0 or i > 3000}
    assert sorted(map(tuple, got)) == all_negatives(rows, anchors, 5, 10, 30, 90)


def test_coordinate_ranges_leave_few_candidates():
    random_ = np.random.default_rng(5)
    points = np.round(100 * random_.standard_normal((4000, 8))).astype(np.int64)
    index = hard_negatives.Index(np.arange(4000), np.zeros(4000), points)
    score = int(np.sort(points @ points[0])[-5])
    found = [places for places, _ in index.scan(points[0], lambda: score)]
    assert set(np.flatnonzero(points @ points[0] >= score)) <= set(np.concatenate(found))
    assert sum(map(len, found)) < 2000


def test_odd_vectors_take_no_part(spark):
    rows = [(1, 1, [1.0]), (2, None, [1.0]), (3, 1, None), (4, 1, [None]), (5, 1, [float("nan")]), (6, 1, [float("inf")]),
            (None, 1, [1.0]), (7, 2, [-0.001])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    whole = hard_negatives.whole_vectors(vectors)
    assert sorted(map(tuple, whole.collect())) == [(1, 1, [256]), (7, 2, [-1])]
    assert hard_negatives.mine_hard_negatives(whole.limit(0), whole.limit(0)).count() == 0
    assert hard_negatives.mine_hard_negatives(whole, whole).count() == 0
