"""Packing documents into as few token sequences of a fixed size as possible.

Only documents longer than a sequence are cut: into full pieces, except that
the first piece takes what is left over. Where a piece goes depends only on its
length, so the packing is planned on the number of pieces of each length, at
most one count per length however large the corpus is, and each piece then
finds its place by its rank among the pieces of its length.

Null or empty texts have only the end id. Rows with equal or no ``doc_id`` are
packed like any others. No rows give no pieces.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normix.llm.tokens import default_vocabulary, text_encoder
from normix.session import output_dir, read_table, write_table

SEQUENCE_TOKENS = 1024
END_ID = 2


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece; ``nth`` numbers the pieces of one length within ``part``, the task that made them."""
    end = struct.pack("<I", end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = text_encoder(vocabulary), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch["text"].to_pylist()):
                ids = encoder.encode(text) + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((i, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), seen[b - a]))
                    seen[b - a] += 1
            row, piece, start, length, crc, nth = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(row)), "piece": piece.astype(np.int32), "start": start,
                "length": length, "ids_crc32": crc, "part": np.full(len(row), part, np.int32), "nth": nth,
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long"
    )


def _fill(counts: np.ndarray, capacity: int) -> list[int]:
    """The lengths that go into the next sequence, by best-two-fit.

    Fill greedily with the longest piece that fits; then, if two pieces not yet
    packed fit the gap left by taking out the smallest one more tightly, let
    them replace it.
    """
    left, filled, gap = counts.copy(), [], capacity
    lengths = np.arange(capacity + 1)
    while len(fitting := np.flatnonzero(left[: gap + 1])):
        filled.append(int(fitting[-1]))
        left[filled[-1]] -= 1
        gap -= filled[-1]
    if gap and len(filled) > 1:
        room = gap + filled[-1]
        longest = np.maximum.accumulate(np.where(left[: room + 1] > 0, lengths[: room + 1], 0))  # that fits each gap
        first = np.flatnonzero(left[: room + 1])
        second = longest[room - first]
        twice = (second == first) & (left[first] < 2)
        second[twice] = longest[np.maximum(first[twice] - 1, 0)]
        sums = np.where(second > 0, first + second, 0)
        if len(sums) and sums.max() > filled[-1]:
            best = int(sums.argmax())
            filled[-1:] = sorted((int(first[best]), int(second[best])), reverse=True)
    return filled


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for ``counts[l]`` pieces of each length ``l``.

    Sequences are filled one after another; the same choice is made again as
    long as its lengths last, so it is made once for all of them. A row says:
    pieces of ``length`` from rank ``rank`` on are dealt out to ``times``
    sequences, from ``sequence`` on, round after round, at ``offset`` and
    following. So copies of a document, which have ranks in a row, go to
    different sequences.
    """
    counts, places, sequence = counts.copy(), [], 0
    rank = np.zeros(capacity + 1, np.int64)
    while counts.any():
        filled = _fill(counts, capacity)
        lengths, each = np.unique(filled, return_counts=True)
        times = int((counts[lengths] // each).min())
        offset = 0
        for length, n in zip(lengths.tolist(), each.tolist()):
            places.append((length, rank[length], times, sequence, offset))
            rank[length] += n * times
            counts[length] -= n * times
            offset += n * length
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame, folder: str, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Where each piece of each document (``doc_id``, ``text``) goes; intermediate tables are written below ``folder``."""
    pieces = write_table(cut_documents(docs, vocabulary, capacity, end_id), f"{folder}/pieces")
    made = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    made = write_table(made.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), f"{folder}/counts")
    counts = np.zeros(capacity + 1, np.int64)
    for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row per length
        counts[r.length] = r.n
    places = plan_sequences(counts, capacity)
    keys = places[:, 0] << 48 | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, first, times, sequence, offset = places[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            batch = batch.drop_columns(["rank"])
            batch = batch.append_column("sequence_id", pa.array(sequence + (rank - first) % times))
            yield batch.append_column("offset", pa.array(offset + (rank - first) // times * length))

    ranked = pieces.join(made.select("length", "part", "before"), ["length", "part"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return ranked.select(*columns, (F.col("before") + F.col("nth")).alias("rank")).mapInArrow(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def run_pack_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 1,024 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, output_dir(spark, "pack_documents", out_dir), vocabulary or default_vocabulary())
