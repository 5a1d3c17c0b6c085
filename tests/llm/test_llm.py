"""Corpus operators on small made-up texts, against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import hashlib
import itertools
import re
import textwrap
import tracemalloc
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from normix.llm import fingerprints, huffman, language, licenses, mixing, packing, quality, rules, simhash, token_files, tokens, toxicity
from normix.llm.text_stats import count_text
from normix.llm.tokens import TextEncoder, default_vocabulary

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING, counts STRING, weight STRING"
LABELS = "doc_id BIGINT, quality INT, toxic INT"
WORDS = "river stone cloud amber window garden quiet lantern morning harbour silver meadow paper winter travel music".split()


def _prose(seed: int, n: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


@pytest.fixture(scope="module")
def folder(spark, scratch):
    return lambda: f"{scratch}/{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, an empty and a very long text, repeated rows and ids, and columns named like results."""
    texts = [None, "", "   \n ", _prose(1), _prose(1), _prose(1) + " end", "word " * 30_000, "a   b\n \nc é😀", "<|endoftext|>", _prose(2)]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else "s", 1, "x", "y", "z") for i, t in enumerate(texts)]
    rows += [rows[3], (None, _prose(3), "en", "s", None, None, None, None), (9, "other text", "de", "s", 1, "x", "y", "z")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: every fifth is junk full of symbols, every seventh insults someone with made-up words."""
    rows, labels = [], []
    for i in range(420):
        text = _prose(i)
        if i % 5 == 0:
            text = text.replace(" ", "$$$ ")
        if i % 7 == 0:
            words = text.split()
            for at, term in zip((5, 20, 40), ("zorgface", "blumphead", "zorgface")):
                words[at + i % 9] = term
            text = " ".join(words)
        rows.append((i, text, "en", f"s{i % 3}", len(text), "x", "y", "z"))
        labels.append((i, int(i % 5 > 0), int(i % 7 == 0)))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, LABELS)


def _all(df):
    return df.collect()


def test_encoder_equals_the_tokenizer():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    tokenizer.encode_special_tokens = True
    encoder = TextEncoder(default_vocabulary())
    parts = ["a", " ", "  ", "\n", "\t", "é", "don't", "12", "$$", ".", "<|endoftext|>", "word.\nNext", " ", "\x1c"]
    rng = np.random.default_rng(0)
    for text in ["", *("".join(rng.choice(parts, 9)) for _ in range(500))]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_keeps_frequent_words_while_new_ones_come(monkeypatch):
    monkeypatch.setattr(tokens, "WORDS_KEPT", 3)
    monkeypatch.setattr(tokens, "NEW_WORDS", 20)
    tokenizer, encoder = Tokenizer.from_file(default_vocabulary()), TextEncoder(default_vocabulary())
    text = " river stone.\nCloud river, " + " river ".join(WORDS[:12])
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert "river" in encoder.words and "stone.\nCloud" not in encoder.words
    encoder.encode(" " + " ".join(WORDS * 3))
    assert len(encoder.words) <= 3


def test_coding_many_ids_takes_little_memory_beside_them():
    ids = np.random.default_rng(1).integers(0, 4000, 2_000_000).astype("<u2")
    lengths = huffman.code_lengths(np.bincount(ids))
    tracemalloc.start()
    try:
        huffman.encode(ids, lengths, 256)
        assert tracemalloc.get_traced_memory()[1] < 10 * len(ids)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("n, ids", [(0, 4), (1, 4), (256, 1), (257, 2), (5000, 3000), (80_000, 70_000)])
def test_huffman_round_trip(n, ids):
    values = np.minimum(np.random.default_rng(n).zipf(1.3, n) - 1, ids - 1)
    values = np.concatenate([values, np.arange(ids)]) if ids > n // 2 else values
    n = len(values)
    lengths = huffman.code_lengths(np.bincount(values, minlength=ids))
    data, starts = huffman.encode(values, lengths, 64)
    assert huffman.decode(data, n, lengths, starts, 64).tolist() == values.tolist()
    assert lengths.max() <= max(huffman.LONGEST_CODE, np.unique(values).size.bit_length())


def test_token_files_round_trip(spark, odd_docs, folder):
    files = token_files.write_token_files(odd_docs, folder(), default_vocabulary(), file_ids=500)
    got = _all(token_files.read_token_files(files).orderBy("start"))
    tokenizer = Tokenizer.from_file(default_vocabulary())
    tokenizer.encode_special_tokens = True
    want = Counter()
    for r in _all(odd_docs):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        want[r.doc_id, len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == [0, *itertools.accumulate(r.n_tokens for r in got)][:-1]
    assert [r.doc_id for r in got if r.doc_id is not None] == sorted(r.doc_id for r in got if r.doc_id is not None)
    empty = token_files.write_token_files(odd_docs.limit(0), folder(), default_vocabulary())
    assert _all(token_files.read_token_files(empty)) == []


def test_packing_is_gapless_whole_and_tight(odd_docs, folder):
    got = packing.pack_documents(odd_docs, folder(), default_vocabulary()).toPandas().sort_values(["sequence_id", "offset"])
    ends = (got.offset + got.length).to_numpy()
    assert ends.max() <= 1024 and ((got.offset == 0) | (got.offset == np.r_[0, ends[:-1]])).all()
    assert (got[got.piece > 0].length == 1024).all() and len(got[got.piece == 0]) == odd_docs.count()
    assert got.sequence_id.nunique() == -(-got.length.sum() // 1024)
    assert _all(packing.pack_documents(odd_docs.limit(0), folder(), default_vocabulary())) == []


def test_copies_go_to_different_sequences(spark, folder):
    text = _prose(1, 60)
    docs = spark.createDataFrame([(i // 5, text) for i in range(60)], "doc_id BIGINT, text STRING")
    got = packing.pack_documents(docs, folder(), default_vocabulary()).toPandas()
    assert got.sequence_id.nunique() < 12 and got.groupby("doc_id").sequence_id.nunique().min() >= 4


def test_two_smaller_pieces_replace_one_that_leaves_a_gap():
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    assert sorted(packing._fill(counts, 10)) == [2, 2, 6]


def test_near_copies_equal_brute_force(odd_docs, folder):
    got = _all(simhash.group_near_copies(odd_docs, folder()))
    want = {f"{simhash.simhash(r.text):016x}" for r in _all(odd_docs)}
    assert {r.fingerprint for r in got} == want and len(got) == odd_docs.count()
    group = {p: {p} for p in want}
    for a, b in itertools.combinations(want, 2):
        if (int(a, 16) ^ int(b, 16)).bit_count() <= 4 and group[a] is not group[b]:
            group[a] |= group[b]
            for p in group[b]:
                group[p] = group[a]
    least = lambda p: min((r.doc_id for r in got if r.fingerprint in group[p] and r.doc_id is not None), default=None)
    assert all(r.component_id == least(r.fingerprint) for r in got)
    kept = simhash.keep_one_of_each_group(odd_docs, folder())
    ids = [r.doc_id for r in _all(kept)]
    assert kept.columns == odd_docs.columns and len(ids) == len(set(ids)) and {0, 3}.issubset(ids) and not {1, 2, 4}.intersection(ids)
    assert _all(simhash.group_near_copies(odd_docs.limit(0), folder())) == []


def test_links_reach_along_chains(spark, folder):
    chain = [0]
    for i in range(40):
        chain.append(chain[-1] ^ 0b1111 << i)  # each has four bits or fewer from the last
    prints = spark.createDataFrame([(p,) for p in set(chain)], "fingerprint BIGINT")
    groups = simhash.connected_components(simhash.near_fingerprints(prints), folder())
    assert {r.component for r in _all(groups)} == {0} and groups.count() == len(set(chain)) - 1
    assert all(any(set(g) <= set(four) for g in simhash.byte_groups()) for four in itertools.combinations(range(8), 4))


def test_long_lists_lose_no_link(spark, folder):
    rng = np.random.default_rng(7)
    center = 0x0123456789ABCDEF
    family = {center ^ sum(1 << int(b) for b in rng.choice(40, rng.integers(0, 7), replace=False)) for _ in range(400)}
    prints = spark.createDataFrame([(p,) for p in family], "fingerprint BIGINT")
    groups = [{(r.node, r.component) for r in _all(simhash.connected_components(simhash.near_fingerprints(prints, longest=n), folder()))} for n in (1000, 30, 1)]
    assert groups[0] == groups[1] == groups[2] and len(groups[0]) > 100


def test_text_counts():
    assert count_text("a b c\na b c\n\n#x A") == (8, 9, 1, 1, 6, 1)
    assert count_text(None) == count_text("") == (0, 0, 0, 0, 0, 0)


def test_rules_and_quality_reject_junk_alone(labelled, odd_docs, folder):
    docs, labels = labelled
    for kept in (rules.keep_by_rules(docs, labels), quality.keep_good(docs, labels, folder())):
        assert kept.columns == docs.columns
        assert {r.doc_id for r in _all(kept.select("doc_id"))} == {i for i in range(420) if i % 5}
    none = labels.limit(0)
    assert quality.keep_good(odd_docs, none, folder()).count() == odd_docs.count()
    assert rules.judge(odd_docs, none).where("kept != base_failed").count() == odd_docs.count()
    assert quality.keep_good(odd_docs, labels, folder()).columns == odd_docs.columns
    assert _all(rules.keep_by_rules(docs.limit(0), labels)) == _all(quality.keep_good(docs.limit(0), labels, folder())) == []


def test_mixture_meets_its_targets(labelled, odd_docs, folder):
    docs = labelled[0].withColumn("source", F.when(F.col("doc_id") < 300, "large").otherwise(F.col("source")))
    mixed = mixing.mix(docs, folder(), {"source": 0.5, "lang": 1.0, "topic": 1.0}).withColumn("of", F.col("document.source")).toPandas()
    reads = (mixed.tokens * mixed.weight).groupby(mixed["of"]).sum()
    target = mixed.tokens.groupby(mixed["of"]).sum() ** 0.5
    assert np.allclose(reads / reads.sum(), target / target.sum(), rtol=5e-3)
    drawn = mixing.sample_mixture(docs, folder(), {"source": 0.5, "lang": 1.0, "topic": 1.0})
    drawn = drawn.groupBy("source").agg(F.sum(mixing.token_estimate(F.col("text"))).alias("tokens")).toPandas().set_index("source").tokens
    assert np.allclose(drawn / drawn.sum(), (target / target.sum())[drawn.index], atol=0.04)
    assert mixing.sample_mixture(odd_docs, folder()).columns == odd_docs.columns
    assert mixing.mix(odd_docs, folder()).count() == odd_docs.count() and _all(mixing.mix(odd_docs.limit(0), folder())) == []


def test_three_sets_of_shares_hold_at_once(spark, folder):
    tokens = np.random.default_rng(4).integers(1, 900, (3, 2, 2)).astype(float)
    rows = [(*(f"{'slt'[d]}{v}" for d, v in enumerate(at)), int(n)) for at, n in np.ndenumerate(tokens)]
    cells = spark.createDataFrame(rows, "source STRING, lang STRING, topic STRING, tokens BIGINT")
    targets = {"source": {"s0": 0.5, "s2": 0.1}, "lang": {"l0": 0.3, "l1": 0.7}, "topic": 0.5}
    root = tokens.sum((0, 1)) ** 0.5
    want, shares = tokens / tokens.sum(), [np.array([0.5, 0.4, 0.1]), np.array([0.3, 0.7]), root / root.sum()]
    for _ in range(200):
        for d, share in enumerate(shares):
            others = tuple(i for i in range(3) if i != d)
            want *= np.expand_dims(share / want.sum(others), others)
    got = {(r.source, r.lang, r.topic): r.weight / tokens.sum() for r in _all(mixing.rake(cells, targets, folder(), tolerance=1e-7))}
    assert np.allclose([got[r[:3]] for r in rows], want.ravel(), rtol=1e-5)
    none = mixing.rake(cells, {"source": {"s0": 1.0}}, folder())
    assert {r.source for r in _all(none.where("weight > 0"))} == {"s0"}
    diagonal = spark.createDataFrame([("a", "x", 1), ("b", "y", 1)], "source STRING, lang STRING, tokens BIGINT")
    with pytest.warns(UserWarning, match="off its target"):
        mixing.rake(diagonal, {"source": {"a": 0.9, "b": 0.1}, "lang": {"x": 0.1, "y": 0.9}}, folder(), sweeps=3)


def test_language_of_held_out_texts(spark, odd_docs):
    other = lambda text: text[::-1]
    rows = [(i, _prose(i) if i % 2 else other(_prose(i)), "en" if i % 2 else "ne") for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, "123 !", "en"), (61, None, None), (62, "½ ² ① Ⅷ", None)], "doc_id BIGINT, text STRING, lang STRING")
    found = docs.select("doc_id", language.predict_language(language.learn_languages(docs.where("doc_id < 40"))).alias("p"))
    got = {r.doc_id: r.p.lang_pred for r in _all(found)}
    assert all(got[i] == lang for i, _, lang in rows) and got[60] == got[61] == got[62] == "und"
    assert {r.p.lang_pred for r in _all(odd_docs.select(language.predict_language({}).alias("p")))} == {"und"}


def test_rare_languages_are_learned_from_all_their_texts(spark):
    rows = [(i, _prose(i), "en") for i in range(600)] + [(600 + i, f"rara{'abc'[i]} lingua", "la") for i in range(3)]
    learned = language.learn_languages(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING"), 2000)
    assert set(learned) == {"en", "la"} and set(learned["la"].split()) == {"lingua", "raraa", "rarab", "rarac"}
    assert 1500 < len(learned["en"]) < 4000


def test_phrases_are_longest_matches():
    text = "banana\nabba"
    automaton = language.suffix_automaton(text)
    for word in map("".join, itertools.product("abnx", repeat=5)):
        want, rest = 0, word
        while rest:
            n = max((n for n in range(1, len(rest) + 1) if rest[:n] in text), default=1)
            want, rest = want + 1, rest[n:]
        assert language.count_phrases(word, automaton) == want


def test_fuzzy_lexicon_equals_edit_distance():
    lexicon = toxicity.FuzzyLexicon(["abcab", "bbcaa"])

    def near(a, b):
        if a == b:
            return True
        edits = {b[:i] + b[i + 1 :] for i in range(len(b))} | {b[:i] + c + b[j:] for i in range(len(b) + 1) for j in (i, i + 1) for c in "abcd"}
        return a in edits

    for n in (4, 5, 6):
        for word in map("".join, itertools.product("abcd", repeat=n)):
            assert lexicon.near(word) == (near(word, "abcab") or near(word, "bbcaa"))


def test_toxicity_of_held_out_texts(spark, labelled, odd_docs):
    docs, labels = labelled
    scored = toxicity.score_toxicity(docs, labels, F.col("doc_id") < 300)
    assert {r.doc_id for r in _all(scored.where("predicted = 1 AND doc_id >= 300"))} == {i for i in range(300, 420) if i % 7 == 0}
    assert toxicity.score_toxicity(odd_docs, labels, F.lit(True)).where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    lexicon = toxicity.FuzzyLexicon(["zorgface"])
    assert toxicity.count_hits('you zorgface, zorgfac! she said: "zorgface"', lexicon) == (1, 1, 1)


def test_copies_of_a_text_remove_no_terms(labelled):
    known = labelled[0].join(labelled[1], "doc_id").select("doc_id", "text", F.col("toxic").alias("label"))
    copies = known.where("doc_id = 7").withColumn("doc_id", F.explode(F.sequence(F.lit(1000), F.lit(1400))))
    assert toxicity.learn_terms(known.unionByName(copies)) == toxicity.learn_terms(known) == ["blumphead", "zorgface"]


def test_digits_and_symbols_stand_for_letters():
    lexicon = toxicity.FuzzyLexicon(["zorgface", "blum"], ["plum"])
    made_up = ["z0rgface", "zorg*ace!", "(zo-rgface)", "bl*m", "blumm", "b1um,"]  # misspelled on purpose, for this test
    assert [lexicon[w] for w in made_up] == [1] * 6
    assert [lexicon[w] for w in ("zorgface's", "blum.", "plum", "z0rgf4ce", "2024", "***")] == [2, 2, 0, 0, 0, 0]


def test_fingerprints_estimate_likeness(spark, odd_docs, folder, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_BLOCK", 7)
    docs = spark.createDataFrame([(10 * i, _prose(i // 2, 200)) for i in range(60)], "doc_id BIGINT, text STRING")
    got = fingerprints.compare_with_edited(docs, folder()).toPandas().sort_values("doc_id", ignore_index=True)
    texts = [_prose(i // 2, 200) for i in range(60)]

    def likeness(a, b):
        a, b = (Counter(w for w in t.lower().split(" ") for _ in w) for t in (a, b))
        return (a & b).total() / (a | b).total()

    after = [*texts[1:], texts[0]]
    edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, after)]
    assert got.edited_sha256.tolist() == [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    assert got.n_chars.tolist() == [len(t) for t in texts]
    assert abs(got.near_edited.mean() - np.mean([likeness(*p) for p in zip(texts, edited)])) < 0.06
    assert abs(got.near_next.mean() - np.mean([likeness(*p) for p in zip(texts, after)])) < 0.06
    assert (got.fingerprint[::2].to_numpy() == got.fingerprint[1::2].to_numpy()).all() and (got.near_next[::2] == 1).all()
    assert fingerprints.compare_with_edited(odd_docs, folder()).count() == odd_docs.count()
    following = {r.doc_id: r.next_text for r in _all(fingerprints.with_next(spark.createDataFrame([(None, "n"), (1, "a"), (2, "b")], "doc_id INT, text STRING")))}
    assert following == {None: "a", 1: "b", 2: "a"}
    assert _all(fingerprints.compare_with_edited(odd_docs.limit(0), folder())) == []


def test_wrapping_a_text_keeps_its_fingerprint(spark, folder):
    text = _prose(1, 200)
    wrapped = [text, textwrap.fill(text, 72), text.replace(" ", "\n"), text.replace(" ", " \t\r\n")]
    docs = spark.createDataFrame(list(enumerate(wrapped)), "doc_id BIGINT, text STRING")
    got = _all(fingerprints.compare_with_edited(docs, folder()))
    assert len({r.fingerprint for r in got}) == 1 and all(r.near_next == 1 for r in got)


def test_licences_come_from_notices_and_directories(spark, folder):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/own.py", "code\nLicensed under the Apache License, Version 2.0."),
        ("c/x.py", "no licence here at all, only words about rivers"), ("c/x.py", None), (None, "Released under the MIT License."), ("a/b/c/y", ""),
    ]
    files = spark.createDataFrame([(*r, "x") for r in rows], "path STRING, text STRING, licence STRING")
    got = {(r.file.path, r.licence, r.basis) for r in _all(licenses.scan_licences(files, folder()))}
    assert got == {
        ("a/LICENSE", "MIT", "notice"), ("a/b/x.py", "MIT", "a/"), ("a/b/own.py", "Apache-2.0", "notice"),
        ("c/x.py", None, None), (None, None, None), ("a/b/c/y", "MIT", "a/"),
    }
    assert _all(licenses.scan_licences(files.limit(0), folder())) == []


def test_licence_texts_and_headers_are_named(spark, folder):
    gpl2 = """                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n
 Copyright (C) 1989, 1991 Free Software Foundation, Inc.\n Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.\n\n                            Preamble\n
  The licenses for most software are designed to take away your\nfreedom to share and change it.  By contrast, the GNU General Public
License is intended to guarantee your freedom to share and change free\nsoftware--to make sure the software is free for all its users."""
    gpl3 = """#!/usr/bin/env python\n#\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#\n# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of\n# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.\n\nimport os"""
    bsd3 = """Copyright (c) 2020, A. Writer\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:
\n1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.
\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission."""
    apache = """/*\n * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at\n *\n *     http://www.apache.org/licenses/LICENSE-2.0\n */\nclass A {}"""
    mit = """MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."""
    texts = {"GPL-2.0": gpl2, "GPL-3.0": gpl3, "BSD-3-Clause": bsd3, "BSD-2-Clause": bsd3[: bsd3.index("3. Neither")], "Apache-2.0": apache, "MIT": mit}
    files = spark.createDataFrame([(f"{k}/LICENSE", v) for k, v in texts.items()], "path STRING, text STRING")
    got = {r.path: r for r in _all(licenses.own_notices(files, folder()))}
    assert {p: r.licence for p, r in got.items()} == {f"{k}/LICENSE": k for k in texts}
    assert all(re.search(licenses.RARE_STEMS, text) for _, text in licenses.TEMPLATES)

    terms = lambda text: Counter(re.findall(r"[a-z0-9]+(?:[.-][a-z0-9]+)*", text.lower()))
    units = []
    for path, text in zip(got, (texts[p.split("/")[0]] for p in got)):
        plain = re.sub(licenses.COMMENT_MARKS, "", text)
        units += [(path, terms(u)) for u in {*re.split(licenses.BLANK_LINES, plain), *plain.split("\n")} if re.search(licenses.RARE_STEMS, u)]
    used = Counter(t for _, u in units for t in u)
    n = len(units) + len(licenses.TEMPLATES)
    weigh = lambda counts: {t: c * (np.log((1 + n) / (1 + used[t])) + 1) for t, c in counts.items()}
    length = lambda v: np.sqrt(sum(x * x for x in v.values()))
    cosine = lambda a, b: sum(a[t] * b.get(t, 0) for t in a) / length(a) / length(b)
    for path, r in got.items():
        own = [weigh(terms(text)) for licence, text in licenses.TEMPLATES if licence == r.licence]
        assert np.isclose(r.cosine, max(cosine(weigh(u), t) for p, u in units if p == path for t in own))
