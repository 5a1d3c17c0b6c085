"""The best documents for each of a set of questions, by the words that they share.

A document's score for a question adds up, over the question's distinct words,
the word's rarity times how much of the document it makes up. That is an inner
product of two sparse vectors of whole numbers, so the best documents are found
by an exact search of ball trees (:mod:`normix.llm.ball_tree`), each over some
thousands of documents. A first search, through a 64th of the documents, gives
every question a score that its results must reach; so the trees of the rest
skip most of their nodes, and few rows are left to merge.

Words are runs of ASCII letters and digits and of any characters beyond ASCII;
A to Z are lower-cased. Null and empty texts have none: such documents are never
found, and such questions find nothing. Repeated documents each count. Rows of
questions with equal ids are one question with the words of all. Of equal
scores the smaller ``doc_id`` comes first, a null one last.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normix.llm.ball_tree import BallTree
from normix.session import output_dir, read_table, write_table

TOP = 50
QUESTIONS_AT_ONCE = 500
DOCS_PER_TREE = 20_000
ENTRIES_PER_TREE = 4_000_000
ONE_IN = 64
NO_ID = np.iinfo(np.int64).max
# Bytes that end a word become spaces, and capital letters small ones.
TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8."""
    return (text or b"").translate(TO_WORDS).split()


def _word_counts(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of words, and ``terms`` and ``times`` of the ``known`` words, for each document with a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n_words = [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                in_text = words(text)
                times = Counter(map(known.get, in_text))
                times.pop(None, None)
                found.append(times)
                n_words.append(len(in_text))
            lists = {"terms": [list(t) for t in found], "times": [list(t.values()) for t in found]}
            table = {"doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64())}
            yield pa.record_batch(table | {k: pa.array(v, pa.list_(pa.int32())) for k, v in lists.items()})

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(count, "doc_id long, n_words long, terms array<int>, times array<int>").where("n_words > 0")


def _search(vectors: DataFrame, queries: np.ndarray, least: np.ndarray, n_docs: int, n_words: int, top: int) -> DataFrame:
    """The best documents of each tree for each question: ``question`` (row of ``queries``), ``doc_id``, ``score``."""

    def best(ids: list, sizes: list, lengths: list, terms: list, times: list) -> pa.RecordBatch:
        ids, sizes, lengths, terms, times = (np.concatenate(x) for x in (ids, sizes, lengths, terms, times))
        rows = np.repeat(np.arange(len(ids)), lengths)
        measure = 50 + 50 * sizes * n_docs // n_words
        values = 1_000_000_000 * times // (1000 * times + 20 * measure[rows])
        found = BallTree(ids, rows, terms, values, queries.shape[1]).search(queries, top, least)
        of = np.repeat(np.arange(len(found)), [len(i) for i, _ in found])
        ids, scores = (np.concatenate(x) for x in zip(*found))
        return pa.record_batch({"question": of, "doc_id": pa.array(ids, mask=ids == NO_ID), "score": scores})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, entries = [], 0, 0
        for batch in batches:
            terms, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            lengths = batch["terms"].value_lengths().to_numpy()
            held.append((batch["doc_id"].fill_null(NO_ID).to_numpy(), batch["n_words"].to_numpy(), lengths, terms, times))
            docs, entries = docs + len(lengths), entries + len(terms)
            if docs >= DOCS_PER_TREE or entries >= ENTRIES_PER_TREE:
                yield best(*zip(*held))
                held, docs, entries = [], 0, 0
        if docs:
            yield best(*zip(*held))

    return vectors.mapInArrow(search, "question long, doc_id long, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("question").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _rank_block(docs: DataFrame, questions: dict, folder: str, top: int) -> DataFrame:
    spark = docs.sparkSession
    known = {word: i for i, word in enumerate(sorted(set().union(*questions.values())))}
    vectors = write_table(_word_counts(docs, known), f"{folder}/vectors")
    total = vectors.agg(F.count("*").alias("docs"), F.sum("n_words").alias("words")).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    queries = np.zeros((len(questions), max(1, len(known))), np.int64)
    for query, terms in zip(queries, questions.values()):
        for term in (known[t] for t in terms):
            query[term] = math.floor(1000 * math.log((2 * total.docs + 2) / (2 * holding.get(term, 0) + 1)))
    vectors = vectors.where(F.size("terms") > 0)
    search = lambda part, least, trees: _ranked(_search(part.repartition(trees), queries, least, total.docs, total.words or 1, top), top)
    trees = lambda rows: math.ceil(rows / DOCS_PER_TREE) or 1
    some = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(ONE_IN)) == 0)
    first = search(some, np.ones(len(queries)), trees(total.docs / ONE_IN)).groupBy("question").agg(F.max("rank").alias("n"), F.min("score").alias("least"))
    least = np.ones(len(queries), np.int64)
    for row in first.where(F.col("n") == top).collect():
        least[row.question] = row.least
    ids = spark.createDataFrame(list(enumerate(questions)), "question long, item_id long")
    return search(vectors, least, trees(total.docs)).join(F.broadcast(ids), "question").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, questions: DataFrame, folder: str, top: int = TOP) -> DataFrame:
    """The ``top`` documents with a score above 0 for each of ``questions`` (``item_id``, ``text``), ranked from 1.

    Questions are taken ``QUESTIONS_AT_ONCE``, each lot against all documents.
    """
    blocks = math.ceil(questions.count() / QUESTIONS_AT_ONCE) or 1
    ranked = []
    for i in range(blocks):
        lot: dict = defaultdict(set)
        for row in questions.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).select("item_id", "text").collect():
            lot[row.item_id].update(words((row.text or "").encode()))
        ranked.append(write_table(_rank_block(docs, lot, f"{folder}/{i}", top), f"{folder}/{i}/ranked"))
    return docs.sparkSession.read.schema(ranked[0].schema).parquet(*(f"{folder}/{i}/ranked" for i in range(blocks)))


def run_ranked_search(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank the whole ``documents`` table for every row of ``benchmark``."""
    docs, questions = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return rank_documents(docs, questions, output_dir(spark, "ranked_search", out_dir))
