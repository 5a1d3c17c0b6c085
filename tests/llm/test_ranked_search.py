"""Ranked search against a plain scoring of every document for every question."""

from __future__ import annotations

import math
import re
import uuid

import numpy as np
import pytest

from normix.llm import ball_tree, ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in WORD.findall(text or "")]


def _plain_scores(docs, terms):
    docs = [(i, _terms(t)) for i, t in docs]
    docs = [(i, t) for i, t in docs if t]
    n_docs, n_terms = len(docs), sum(len(t) for _, t in docs)
    found = []
    for doc_id, held in docs:
        measure, score = 50 + 50 * len(held) * n_docs // n_terms, 0
        for term in set(terms):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in t for _, t in docs) + 1)))
            score += weight * (1_000_000_000 * held.count(term) // (1000 * held.count(term) + 20 * measure))
        if score > 0:
            found.append((-score, math.inf if doc_id is None else doc_id))
    return sorted(found)


@pytest.mark.parametrize("leaf, tree", [(64, 20_000), (3, 40)])
def test_ranks_equal_plain_scoring(spark, scratch, monkeypatch, leaf, tree):
    monkeypatch.setattr(ball_tree, "LEAF_SIZE", leaf)
    monkeypatch.setattr(ranked_search, "DOCS_PER_TREE", tree)
    monkeypatch.setattr(ranked_search, "QUESTIONS_AT_ONCE", 4)
    rng = np.random.default_rng(leaf)
    pool = [f"w{i}" for i in range(60)] + ["Äther", "don't", "x-y", "ÉA"]
    make = lambda n: " ".join(pool[i] for i in np.minimum(rng.zipf(1.4, n) - 1, len(pool) - 1))
    docs = [(i, make(int(rng.integers(1, 60)))) for i in range(200)]
    docs += [(900 + i, docs[7][1]) for i in range(30)] + [(None, docs[7][1]), (7, docs[7][1]), (300, None), (301, ""), (302, " .,! ")]
    docs += [(303, "w1 " * 20_000 + "w50")]
    questions = [(i, make(12)) for i in range(8)] + [(20, None), (21, "nowhere"), (22, docs[7][1]), (23, "w3"), (23, "W4 w3")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id BIGINT, text STRING, rank STRING")
    items = spark.createDataFrame([(i, t, "y") for i, t in questions], "item_id BIGINT, text STRING, score STRING")
    rows = ranked_search.rank_documents(table, items, f"{scratch}/{uuid.uuid4().hex}", top=10).collect()
    got = {i: [] for i, _ in questions}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got[r.item_id].append((-r.score, math.inf if r.doc_id is None else r.doc_id))
        assert r["rank"] == len(got[r.item_id])
    for item in got:
        terms = [t for i, text in questions if i == item for t in _terms(text)]
        assert got[item] == _plain_scores(docs, terms)[:10]


def test_no_documents_or_questions_give_no_ranks(spark, scratch):
    table = spark.createDataFrame([(1, "a b")], "doc_id BIGINT, text STRING")
    items = table.withColumnRenamed("doc_id", "item_id")
    for docs, questions in ((table.limit(0), items), (table, items.limit(0))):
        assert ranked_search.rank_documents(docs, questions, f"{scratch}/{uuid.uuid4().hex}").collect() == []
