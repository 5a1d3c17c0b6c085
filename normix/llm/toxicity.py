"""How likely a text is abusive, from a learned lexicon that also finds misspelled terms.

Terms are words that toxic documents use far more often than others, in more
than one context. A Levenshtein automaton is run over the lexicon's trie to find
words one edit away from a term, unless other documents use them as words of
their own. Words are looked up whole, so that a digit or symbol can stand for a
letter, and in the parts between these. The words around each hit tell quotation
and report from abuse. A logistic model weighs the hits of a text.

Null and empty texts have no hits and take the score of any text without one.
Without labels of both kinds every score is 0. Rows with equal ``doc_id`` are
scored one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.llm.training import bounded, fold
from normix.session import read_table

MAX_LABELLED = 40_000
MIN_DOCUMENTS = 4
MIN_CONTEXTS = 4
MIN_RATIO = 20
WINDOW = 3
WORDS_KEPT = 500_000
FEATURES = ["exact", "misspelled", "reported"]

# Words by which English, German, French and Spanish texts report what others said.
REPORTING = {
    "said", "says", "called", "quoted", "quote", "wrote", "word", "term",
    "sagte", "nannte", "schrieb", "zitat", "dit", "appelé", "écrit", "citation", "dijo", "llamó", "escribió", "cita",
}
QUOTED = re.compile(r"[\"“„«‘][^\"”“»’]*$")
LETTERS = re.compile(r"[^\W\d_]+")
CORE = re.compile(r"[^\W_](?:.*[^\W_])?")


def spellings(word: str) -> set[str]:
    """``word`` without its outer punctuation, and each run of letters in it."""
    return {*CORE.findall(word), *LETTERS.findall(word)}


class FuzzyLexicon(dict):
    """Looks up words: 2 for a term, 1 for a word one edit away from a term and not in ``ordinary``, else 0.

    A state holds the trie nodes that can still be reached, with the edits
    spent; states and their transitions are made when first needed.
    """

    def __init__(self, terms: Iterable[str], ordinary: Iterable[str] = ()):
        super().__init__()
        self.terms = set(terms)
        self.ordinary = set(ordinary)
        self.children: list[dict[str, int]] = [{}]
        self.ends: set[int] = set()
        for term in sorted(self.terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends.add(node)
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._with_skips({0: 0})

    def _with_skips(self, nodes: dict[int, int]) -> frozenset:
        """Also the nodes reached by leaving out a letter of the term."""
        for node in [n for n, edits in nodes.items() if not edits]:
            for child in self.children[node].values():
                nodes.setdefault(child, 1)
        return frozenset(nodes.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        nodes: dict[int, int] = {}
        for node, edits in state:
            if (child := self.children[node].get(letter)) is not None:
                nodes[child] = min(edits, nodes.get(child, 1))
            if not edits:
                for other in (node, *self.children[node].values()):  # a letter too many, or another letter
                    nodes.setdefault(other, 1)
        return self._with_skips(nodes)

    def near(self, word: str) -> bool:
        """Whether ``word`` is at most one edit away from a term."""
        state = self.start
        for letter in word:
            following = self.steps.get((state, letter))
            if following is None:
                following = self.steps[state, letter] = self._step(state, letter)
            state = following
            if not state:
                return False
        return any(node in self.ends for node, _ in state)

    def misspelled(self, word: str) -> list[str]:
        """The spellings of ``word`` that stand for a term."""
        return [s for s in spellings(word) if s not in self.ordinary and self.near(s)]

    def __missing__(self, word: str) -> int:
        found = 1 if self.misspelled(word) else 0
        if not self.terms.isdisjoint(spellings(word)):
            found = 2
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = found
        return found


@lru_cache(maxsize=1)
def _lexicon(terms: tuple[str, ...], ordinary: tuple[str, ...]) -> FuzzyLexicon:
    """One lexicon per Python worker, so that its words serve all its tasks."""
    return FuzzyLexicon(terms, ordinary)


def count_hits(text: str | None, lexicon: FuzzyLexicon) -> tuple[int, int, int]:
    """Terms in ``text``, misspelled ones, and those of either kind that are quoted or reported."""
    words = (text or "").lower().split()
    counts = [0, 0, 0]
    for i, hit in enumerate(map(lexicon.__getitem__, words)):
        if hit:
            before = words[max(0, i - WINDOW) : i]
            told = not REPORTING.isdisjoint(w.strip(".,:;!?") for w in before) or QUOTED.search(" ".join([*before, words[i][:1]]))
            counts[2 if told else 2 - hit] += 1
    return tuple(counts)


def learn_terms(known: DataFrame) -> list[str]:
    """The terms of toxic documents in ``known`` (``text``, ``label``).

    Documents with the same words in the same order count once. Near copies repeat
    words with their neighbours, so a term must also stand between different words.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    known = known.select("label", "text", F.xxhash64(words).alias("wording")).dropDuplicates(["label", "wording"])
    sizes = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return []
    used = known.select("label", F.explode(F.array_distinct(words)).alias("word")).where("length(word) > 2").groupBy("word")
    used = used.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    ratio = F.col("toxic") / sizes[1] / ((F.col("other") + 0.5) / sizes[0])
    often = used.where((F.col("toxic") >= MIN_DOCUMENTS) & (ratio >= MIN_RATIO))
    around = known.where("label = 1").select(F.concat(F.array(F.lit("")), words).alias("w"))
    around = around.select(F.explode(F.arrays_zip(F.expr("slice(w, 2, size(w))").alias("word"), F.col("w").alias("before"), F.expr("slice(w, 3, size(w))").alias("after"))).alias("p"))
    contexts = around.select("p.word", F.struct("p.before", "p.after").alias("context")).join(F.broadcast(often), "word")
    contexts = contexts.groupBy("word", "toxic").agg(F.countDistinct("context").alias("contexts"))
    # A real term appears in about as many contexts as documents, up to a number that settles it.
    varied = contexts.where((F.col("contexts") >= MIN_CONTEXTS) & (2 * F.col("contexts") >= F.least("toxic", F.lit(50))))
    return sorted(r.word for r in varied.collect())


def ordinary_words(known: DataFrame, terms: list[str]) -> list[str]:
    """Words one edit away from a term that more other documents in ``known`` use than toxic ones."""
    key = tuple(terms)

    @F.pandas_udf("array<string>")
    def near_terms(texts: pd.Series) -> pd.Series:
        lexicon = _lexicon(key, ())
        return pd.Series([sorted({s for w in set(text.lower().split()) if lexicon[w] == 1 for s in lexicon.misspelled(w)}) for text in texts])

    used = known.select("label", F.explode(near_terms("text")).alias("word")).groupBy("word").agg(F.avg("label").alias("toxic"))
    return sorted(r.word for r in used.where("toxic < 0.5").collect())


def hits(terms: list[str], ordinary: list[str]) -> Column:
    """A struct of ``FEATURES`` for the column ``text``."""
    key = tuple(terms), tuple(ordinary)

    @F.pandas_udf(", ".join(f"{name} long" for name in FEATURES))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_hits(text, _lexicon(*key)) for text in texts], columns=FEATURES, dtype="int64")

    return counted("text")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of the columns of ``x`` and a constant, by Newton's method; ``ridge`` keeps them small."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, the counts of ``FEATURES``, ``score`` and ``predicted`` for each row of ``docs``.

    Learns from ``labels.toxic`` of at most about ``max_labelled`` documents for which ``learn_from`` holds.
    """
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & learn_from).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    known = docs.select("doc_id", "text").join(F.broadcast(bounded(labelled, max_labelled)), "doc_id").where("text IS NOT NULL")
    terms = learn_terms(known)
    found = hits(terms, ordinary_words(known, terms))
    seen = known.select("label", found.alias("hits")).select("label", "hits.*").toPandas()
    scored = docs.select("doc_id", found.alias("hits")).select("doc_id", "hits.*")
    if seen["label"].nunique() < 2:
        return scored.withColumn("score", F.lit(0.0)).withColumn("predicted", F.lit(0))
    *weights, constant = fit_logistic(np.log1p(seen[FEATURES].to_numpy(float)), seen["label"].to_numpy(float)).tolist()
    odds = sum((w * F.log1p(F.col(name)) for name, w in zip(FEATURES, weights)), F.lit(constant))
    return scored.withColumn("score", 1 / (1 + F.exp(-odds))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text of ``documents``, learning from the labels of four fifths of them."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = score_toxicity(docs, labels, fold(5) != 0)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted", *FEATURES)
