"""From raw documents to packed training sequences, one stored stage after another.

``labels`` beside the documents teaches the two filters. Each stage reads what
the one before it stored, so a run that breaks off has lost one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from normix.llm import mixing, packing, quality, rules, simhash
from normix.llm.tokens import default_vocabulary
from normix.session import output_dir, read_table, write_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that their text and their source make more likely good than not."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"), output_dir(spark, "drop_poor_quality"))


def drop_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no learned rule rejects."""
    return rules.keep_by_rules(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs, output_dir(spark, "drop_near_copies"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    return mixing.sample_mixture(docs, output_dir(spark, "mix_sources"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, output_dir(spark, "pack_sequences"), default_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", drop_poor_quality),
    ("quality rules", drop_by_rules),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result says where each piece of the chosen documents is packed."""
    folder = output_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), f"{folder}/stage-{i}")
    return docs
