"""Counts that tell prose from junk, made in one pass over each whole text."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from normix.llm.training import bounded

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]


def count_text(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` of a text, where words are runs of characters other than ASCII white space.

    ``n_dup_lines`` are lines with a word that equal an earlier one;
    ``n_repeat_words`` are the words in windows of three words that occur at
    least twice. A null text has none of anything.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = lambda chars: len(data) - len(data.translate(None, chars))
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        found, until = Counter(windows), 0
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + 3 - max(i, until)
                until = i + 3
    return len(words), len(text) - without(WHITE_SPACE), without(SYMBOLS), len(lines) - len(set(lines)), repeated, without(CAPITALS)


@F.pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _text_counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")


# Spark would otherwise count each text once for a filter and again for its result.
text_counts = _text_counts.asNondeterministic()


def shares(counts: str) -> dict[str, Column]:
    """What rules and classifiers look at, from the struct column ``counts``."""
    n = {name: F.col(f"{counts}.{name}") for name in COUNTS}
    words, chars = F.greatest(n["n_words"], F.lit(1)), F.greatest(n["word_chars"], F.lit(1))
    return {
        "words": n["n_words"].cast("double"),
        "chars_per_word": n["word_chars"] / words,
        "symbol_share": n["n_symbols"] / chars,
        "capital_share": n["n_capitals"] / chars,
        "repeat_share": n["n_repeat_words"] / words,
        "dup_lines_per_100_words": 100 * n["n_dup_lines"] / words,
    }


def labelled_shares(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> pd.DataFrame:
    """``shares`` and ``label`` of about ``max_rows`` labelled documents, or all if there are fewer.

    Documents are chosen by a hash of their id, so the choice doesn't depend on
    how the data lie. Rows without an id or a label are left out; a document
    labelled more than once takes the larger label.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = F.broadcast(bounded(known, max_rows))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "label", text_counts("text").alias("counts"))
    return rows.select("doc_id", "label", *(c.alias(k) for k, c in shares("counts").items())).toPandas().sort_values("doc_id", ignore_index=True)
