"""The main text of web pages, without menus, notices, adverts, forms, comments and other matter around it.

A page is read as a row of text blocks (:mod:`normix.llm.html_blocks`). A
conditional random field (:mod:`normix.llm.chain_field`) marks the blocks of the
main text by the elements round them, their names, lengths and links, and by
their neighbours. It is trained on labelled pages: the given ones, or else
made-up ones in the layouts of common sites.

Character references are decoded and white space in a block becomes one space;
blocks are joined by a line break. Null and empty pages, and pages without a
main text, give an empty text. Rows are read one by one, repeated ones too.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.llm.chain_field import ChainField, learn
from normix.llm.html_blocks import page_blocks
from normix.llm.page_layouts import labelled_pages
from normix.session import read_table

TRAINING_PAGES = 400


def learn_main_text(labelled: Iterable[tuple[str, list[str]]]) -> ChainField:
    """A field that marks main text, from pages and the text blocks that a reader wants of each."""
    sequences = []
    for html, wanted in labelled:
        blocks, wanted = page_blocks(html), {" ".join(w.split()) for w in wanted}
        sequences.append(([b.signs for b in blocks], [b.with_last for b in blocks], [b.text in wanted for b in blocks]))
    return learn(sequences)


def main_text(html: str | None, field: ChainField, known: frozenset[str]) -> str:
    """The main text of one page."""
    blocks = page_blocks(html, known)
    marks = field.mark([b.signs for b in blocks], [b.with_last for b in blocks])
    return "\n".join(b.text for b, marked in zip(blocks, marks) if marked)


def extract_main_text(pages: DataFrame, field: ChainField | None = None) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of ``html`` and its length ``n_chars`` for each of ``pages``."""
    field = field or learn_main_text(labelled_pages(TRAINING_PAGES))
    known = frozenset(field.weights)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(html, field, known) for html in pages], dtype=object)

    texts = pages.select("page_id", "url", extract.asNondeterministic()("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of the whole ``pages`` table."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
