"""Main text of made-up pages: held-out layouts, odd markup, and the field against every possible marking."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from normix.llm import main_text
from normix.llm.chain_field import ChainField
from normix.llm.page_layouts import labelled_pages


@pytest.fixture(scope="module")
def field():
    return main_text.learn_main_text(labelled_pages(main_text.TRAINING_PAGES))


def test_best_marking_equals_a_trial_of_all():
    rng = np.random.default_rng(3)
    for _ in range(40):
        weights, pairs = {str(i): float(rng.normal()) for i in range(5)}, rng.normal(size=(2, 2, 2)).tolist()
        signs = [set(rng.choice(list(weights), 2)) | {"unknown"} for _ in range(7)]
        together = (rng.random(7) < 0.5).tolist()

        def score(marks):
            own = sum(weights.get(s, 0) for m, of in zip(marks, signs) if m for s in of)
            return own + sum(pairs[t][a][b] for t, a, b in zip(together[1:], marks, marks[1:]))

        assert ChainField(weights, pairs).mark(signs, together) == list(max(itertools.product([False, True], repeat=7), key=score))
    assert ChainField({}, pairs).mark([], []) == []


def test_main_text_of_unseen_layouts(field):
    known, right, wrong, missed = frozenset(field.weights), 0, 0, 0
    for html, blocks in labelled_pages(200, seed=7):
        got, want = set(main_text.main_text(html, field, known).split("\n")), {" ".join(b.split()) for b in blocks}
        right, wrong, missed = right + len(got & want), wrong + len(got - want), missed + len(want - got)
    assert right / (right + wrong) > 0.94 and right / (right + missed) > 0.97


PAGE = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies to make this site better.</div>
<article><h1>Fish &amp; chips</h1><p>One <b>bold</b>   line&nbsp;here.<br><p>Short.<p>Tom &lt;b&gt; wrote it on the river bank.</p></article>
<div id="comments"><div class="comment"><b>Ann</b><p>I liked this text a lot, thank you.</p></div></div>
<form><label>Search</label><input></form><footer>&copy; The paper. All rights reserved.</footer>"""  # made up for the test


def test_odd_pages(spark, field):
    html = [PAGE, None, "", "<", "<div><div", "<script>x", "<!-- a", PAGE, "<article>" + "<p>A line of words that goes on.</p>" * 5000 + "</article>", "<div>" * 5000 + "x"]
    rows = [(i if i else None, None, h, "own", "n") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING, text STRING, n_chars STRING")
    got = {r.page_id: r for r in main_text.extract_main_text(pages, field).collect()}
    assert len(got) == len(html)
    assert got[None].text == got[7].text == "Fish & chips\nOne bold line here.\nShort.\nTom <b> wrote it on the river bank."
    assert got[7].n_chars == len(got[7].text) and [got[i].text for i in (1, 2)] == ["", ""]
    assert got[8].text.count("\n") == 4999
    assert main_text.extract_main_text(pages.limit(0), field).collect() == []
