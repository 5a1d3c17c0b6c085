"""Runs of repeated words against a search of every stretch of small made-up texts."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from normix.llm import repeats
from normix.llm.shared_prefixes import SharedPrefixes


def _plain_runs(words):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            end = i
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end + p - i >= max(12, 2 * p):
                found.setdefault((i, end + p - i), p)
            i = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _texts():
    rng = np.random.default_rng(5)
    texts = [list(rng.choice(["a", "b"], int(n))) for n in rng.integers(0, 90, 60)]
    for i in range(60):
        unit = list(rng.choice(list("abcdef"), int(rng.integers(1, 40))))
        tail = (unit * 9)[: int(rng.integers(1, 9 * len(unit)))]
        texts.append([*rng.choice(list("abcdef"), 10), *tail, *rng.choice(list("abcdef"), 7), *unit, *unit])
    return [" ".join(t) for t in texts]


def test_common_lengths_equal_plain_comparison():
    x = np.append(np.random.default_rng(0).integers(0, 2, 300), -1)
    x[100:200] = x[:100]
    a, b = (v.ravel() for v in np.meshgrid(np.arange(301), np.arange(301)))
    a, b = a[a != b], b[a != b]
    got = SharedPrefixes(x, 300).lengths(a, b)
    for i, j, n in zip(a.tolist(), b.tolist(), got.tolist()):
        assert (x[i : i + n] == x[j : j + n]).all() and x[i + n] != x[j + n]


@pytest.mark.parametrize("at_once", [100, 300_000])
def test_runs_equal_plain_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeats, "WORDS_AT_ONCE", at_once)
    texts = [*_texts(), None, "", " \n ", "x " * 30_000, "é\tb\n" * 9, " ".join(map(str, range(50))), "one two " * 6, "one two " * 6]
    texts += [f"{i} " + " ".join(map(str, range(100, 120))) for i in range(20)]  # a passage in many texts
    rows = [(i if i % 50 else None, t, "c") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, runs STRING")
    want = {}
    for i, text, _ in rows:
        words = (text or "").split()
        runs = _plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {w for s, n, p in runs for w in range(s + p, s + n)}
        want.setdefault(i, []).append((runs, " ".join(w for j, w in enumerate(words) if j not in dropped)))
    got = repeats.repeats(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert ([tuple(x) for x in r.runs], r.collapsed) in want[r.doc_id]
    for r in repeats.describe_repeats(docs.where("doc_id IS NOT NULL")).collect():
        runs, text = want[r.doc_id][0]
        longest = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *longest)
        assert r.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert r.collapsed_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
    assert repeats.describe_repeats(docs.limit(0)).collect() == []
