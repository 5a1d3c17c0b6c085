"""The language of a text, by how few known phrases it takes to write it down.

Each language has a suffix automaton of labelled running text. A text is read
from left to right, always taking the longest phrase that the automaton knows; the language that needs the fewest phrases, each counted by the bits
that point to it, is predicted. Phrases take in the space on either side of a
word but don't cross it, so a word costs the same in every text and is read once.

A null text, or one without letters, has the language ``und`` and the score 0.
Equal costs go to the first language in the alphabet. Without labelled texts
every language is ``und``. Rows are judged one by one, repeated ones too.
"""

from __future__ import annotations

import re
from functools import lru_cache
from math import log2

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.llm.training import fold
from normix.session import read_table

UNKNOWN = "und"
LETTERS_PER_LANGUAGE = 60_000
WORDS_KEPT = 500_000
WORD = re.compile(r"[^\W\d_]+")


def letters_of(text: str) -> list[str]:
    """The runs of letters in a text; fractions and numerals like "½" and "Ⅷ" are none."""
    return [part for found in WORD.findall(text) for part in ([found] if found.isalpha() else re.findall(r"\w+", "".join(c if c.isalpha() else " " for c in found)))]


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """The transitions of the smallest automaton whose paths from state 0 are the substrings of ``text``."""
    following, link, length, last = [{}], [-1], [0], 0
    for letter in text:
        state, last = last, len(following)
        following.append({})
        length.append(length[state] + 1)
        link.append(0)
        while state >= 0 and letter not in following[state]:
            following[state][letter] = last
            state = link[state]
        if state >= 0:
            known = following[state][letter]
            if length[known] > length[state] + 1:
                copy = len(following)
                following.append(dict(following[known]))
                length.append(length[state] + 1)
                link.append(link[known])
                link[known] = copy
                while state >= 0 and following[state].get(letter) == known:
                    following[state][letter] = copy
                    state = link[state]
                known = copy
            link[last] = known
    return following


def count_phrases(word: str, automaton: list[dict[str, int]]) -> int:
    """Phrases that ``word`` takes; a letter that the automaton lacks is one of its own."""
    phrases, state = 1, 0
    for letter in word:
        found = automaton[state].get(letter)
        if found is None:
            phrases += state != 0
            found = automaton[0].get(letter, 0)
            phrases += found == 0
        state = found
    return phrases - (state == 0)


class PhraseCounter(dict):
    """For each word, its letters and its phrases in every language, 40 bits each, so that one sum adds them all."""

    def __init__(self, texts: tuple[str, ...]):
        super().__init__()
        self.automata = [suffix_automaton(text) for text in texts]

    def __missing__(self, word: str) -> int:
        parts = letters_of(word)
        found = sum(map(len, parts))
        for i, automaton in enumerate(self.automata, 1):
            found |= sum(count_phrases(f" {part} ", automaton) for part in parts) << 40 * i
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = found
        return found

    def count(self, text: str) -> tuple[int, list[int]]:
        """The letters of ``text``, and its phrases in every language."""
        total = sum(map(self.__getitem__, text.lower().split()))
        letters, *phrases = (total >> 40 * i & (1 << 40) - 1 for i in range(len(self.automata) + 1))
        return letters, phrases


@lru_cache(maxsize=1)
def _counter(texts: tuple[str, ...]) -> PhraseCounter:
    """One counter per Python worker, so that its words serve all its tasks."""
    return PhraseCounter(texts)


def learn_languages(docs: DataFrame, letters: int = LETTERS_PER_LANGUAGE) -> dict[str, str]:
    """Sentences of each ``lang``, about ``letters`` long together, or all if there are fewer.

    They are chosen by a hash among all labelled documents, so a rare language
    is learned as well as a frequent one. A repeated sentence counts once.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    size = F.length("text").cast("double")
    parts = known.groupBy("lang").agg((2 * F.lit(letters) / F.sum(size)).alias("part"))
    sentences = known.select("lang", F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence"))
    draw = F.pmod(F.xxhash64("sentence"), F.lit(1 << 40)) / (1 << 40)
    chosen = sentences.join(F.broadcast(parts), "lang").where((draw < F.col("part")) & F.col("sentence").rlike(r"\p{L}"))
    learned: dict[str, str] = {}
    for row in chosen.select("lang", "sentence").distinct().orderBy("lang", F.xxhash64("sentence"), "sentence").toLocalIterator():
        text = learned.setdefault(row.lang, "")
        if len(text) < letters:
            learned[row.lang] = text + " " + " ".join(letters_of(row.sentence[:letters])) + " "
    return learned


def predict_language(learned: dict[str, str]) -> Column:
    """A struct of ``lang_pred`` and ``score`` for the column ``text``."""
    names, texts = list(learned), tuple(learned.values())
    bits = [log2(len(text) + 2) for text in texts]

    def predict(text: str | None) -> tuple[str, float]:
        letters, phrases = _counter(texts).count(text or "")
        if not letters or not names:
            return UNKNOWN, 0.0
        costs = [n * b for n, b in zip(phrases, bits)]
        best = min(costs)
        return names[costs.index(best)], 1 / sum(2.0 ** max(best - cost, -1000.0) for cost in costs)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(text) for text in column], columns=["lang_pred", "score"])

    return predicted("text")


def run_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every text of ``documents``, learning from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(4) == 2
    found = predict_language(learn_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")
