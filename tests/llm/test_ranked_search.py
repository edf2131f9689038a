"""Ranked search on rows made up for the test, against a plain version that scores every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from atlaspark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, queries, k=10):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    out = []
    for item, text in queries:
        found = []
        for doc_id, c in counted:
            m = 10 + 90 * sum(c.values()) * n // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(found)[:k], 1)]
    return Counter(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 4))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(words[: rng.choice([20, 300])]).capitalize() for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(None, docs[5][1]), (7, docs[7][1]), (2000, None), (2001, ""), (2002, "?! _")]
    docs += [(2003, text(30_000)), (2004, "été ÉTÉ x_y 1st")]
    queries = [(i, text(12)) for i in range(40)] + [(40, docs[5][1]), (40, docs[5][1]), (41, None), (42, "!"), (43, "unseen"), (None, "1ST x")]
    return docs, queries


def search(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x") for r in rows[0]], "doc_id long, text string, rank string").repartition(3)
    queries = spark.createDataFrame([(*r, 1) for r in rows[1]], "item_id long, text string, score int")
    out = ranked_search.rank_documents(docs, queries, **options)
    assert out.columns == ["item_id", "rank", "doc_id", "score"]
    return Counter(tuple(r) for r in out.collect())


def test_same_documents_as_scoring_all(spark, rows):
    assert search(spark, rows) == brute_force(*rows)


def test_small_trees_and_groups_of_queries_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(ranked_search, "TREE_DOCUMENTS", 100)
    assert search(spark, rows, k=3, group_chars=1000) == brute_force(*rows, k=3)


def test_empty_tables(spark, rows):
    assert not search(spark, (rows[0], [])) and not search(spark, ([], rows[1]))


def test_bounds_spare_most_documents(monkeypatch):
    """Documents that hold a query's rare terms stand under few leaves, and only those are scored."""
    rng = np.random.default_rng(2)
    width, n = 400, 4096
    found = np.sort(rng.integers(0, width, (50, 8)), axis=1)
    queries = ranked_search.Queries(np.arange(width, dtype=np.uint64), found.reshape(-1), np.arange(51) * 8)
    scored = []
    keep = ranked_search.Search._keep
    monkeypatch.setattr(ranked_search.Search, "_keep", lambda self, query, *rest: (scored.append(len(query)), keep(self, query, *rest)))
    tree = ranked_search.Search(queries, rng.integers(1, 5000, width), 10)
    shown = np.stack([np.repeat(np.arange(n), 8), rng.integers(0, width // 8, 8 * n) * 8 + np.tile(np.arange(8), n)])
    tree.show(np.arange(n), shown[0], shown[1], rng.integers(1, 900_000, 8 * n))
    assert 0 < sum(scored) < 0.5 * 50 * n
