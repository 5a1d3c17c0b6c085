"""Writing a corpus as compact token-id files, and reading them back.

A file holds consecutive documents in ascending ``doc_id`` order: a magic word,
the sizes of its parts, the code length of every id, an Arrow table of
``doc_id`` and ``n_tokens``, the first bit of every block of ids, and the coded
ids. Every file can be read alone, and every block of a file can be decoded alone.

Null or empty texts have only the end id. Rows with equal ``doc_id`` are all
kept, next to each other; rows without one come first. No rows give no files.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normix.llm import huffman
from normix.llm.tokens import default_vocabulary, text_encoder
from normix.session import output_dir, read_table, write_table

MAGIC = b"NXTOKEN1"
BLOCK_IDS = 256
FILE_IDS = 1 << 21
# Tasks that read files back; each reads several where there are more files.
MAX_READERS = 10_000


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it; ``file:/x`` is what Spark calls ``file:///x``."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def pack_file(table: pa.Table, ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """One file's bytes for the documents of ``table``, whose ids follow each other in ``ids``."""
    bits, starts = huffman.encode(ids, lengths, BLOCK_IDS)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    parts = [zlib.compress(lengths.tobytes()), sink.getvalue().to_pybytes(), starts.astype("<u8").tobytes(), bits]
    return MAGIC + struct.pack("<5Q", len(ids), *map(len, parts)) + b"".join(parts)


def unpack_file(data: bytes) -> tuple[pa.Table, np.ndarray]:
    """The table of documents and all ids of a file that ``pack_file`` made."""
    if data[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token file")
    n_ids, *sizes = struct.unpack_from("<5Q", data, len(MAGIC))
    ends = np.cumsum([len(MAGIC) + 40, *sizes]).tolist()
    lengths, table, starts, bits = (data[a:b] for a, b in zip(ends, ends[1:]))
    lengths = np.frombuffer(zlib.decompress(lengths), np.uint8)
    ids = huffman.decode(bits, n_ids, lengths, np.frombuffer(starts, "<u8"), BLOCK_IDS)
    return pa.ipc.open_stream(table).read_all(), ids


def encode_in_order(docs: DataFrame, vocabulary: str, end_id: int, file_ids: int) -> DataFrame:
    """Runs of consecutive documents in ascending ``doc_id`` order, one row for each file to write.

    ``part`` and ``run`` give the order of the runs; ``used`` and ``n`` count the run's ids.
    """
    end = struct.pack("<I", end_id)

    def row(run: int, doc_ids: list, sizes: list, ids: list) -> pa.RecordBatch:
        joined = np.frombuffer(b"".join(ids), "<u4")
        counts = np.bincount(joined)
        used = np.flatnonzero(counts)
        sink = pa.BufferOutputStream()
        table = pa.table({"doc_id": pa.chunked_array(doc_ids), "n_tokens": pa.array(sizes, pa.int64())})
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        width = "<u2" if len(counts) <= 1 << 16 else "<u4"
        return pa.record_batch({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "run": pa.array([run], pa.int32()),
            "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
            "width": [width], "ids": pa.array([pa.compress(joined.astype(width).tobytes(), "zstd", asbytes=True)], pa.binary()), "n_ids": pa.array([len(joined)], pa.int64()),
            "used": pa.array([used], pa.list_(pa.int64())), "n": pa.array([counts[used]], pa.list_(pa.int64())),
        })

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        run, held, doc_ids, sizes, ids = 0, 0, [], [], []
        for batch in batches:
            first = 0
            for i, text in enumerate(batch["text"].to_pylist(), 1):
                ids.append(encoder.encode(text) + end)
                sizes.append(len(ids[-1]) // 4)
                held += sizes[-1]
                if held >= file_ids:
                    yield row(run, [*doc_ids, batch["doc_id"][first:i]], sizes, ids)
                    run, held, doc_ids, sizes, ids, first = run + 1, 0, [], [], [], i
            if first < batch.num_rows:
                doc_ids.append(batch["doc_id"][first:])
        if ids:
            yield row(run, doc_ids, sizes, ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(encode, "part int, run int, docs binary, width string, ids binary, n_ids long, used array<long>, n array<long>")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0, file_ids: int = FILE_IDS) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) below ``folder``; return one row per file, with the number of ids before it.

    A task that runs again writes its files under new names. The returned
    table, stored by Spark's own commit, names the files that count.
    """
    runs = write_table(encode_in_order(docs, vocabulary, end_id, file_ids), f"{folder}/runs")
    # One row per id of the vocabulary that occurs.
    counted = runs.select(F.explode(F.arrays_zip("used", "n")).alias("x")).groupBy("x.used").agg(F.sum("x.n").alias("n")).collect()
    counts = np.zeros(max((r.used for r in counted), default=-1) + 1, np.int64)
    for r in counted:
        counts[r.used] = r.n
    lengths = huffman.code_lengths(counts)
    target = f"{folder}/tokens"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(target)
        store.create_dir(root, recursive=True)
        for batch in batches:
            for r in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):  # a row may be large
                table = pa.ipc.open_stream(r["docs"]).read_all()
                name = f"{r['part']:06d}-{r['run']:04d}-{uuid.uuid4().hex}.tokens"
                with store.open_output_stream(f"{root}/{name}") as out:
                    out.write(pack_file(table, np.frombuffer(pa.decompress(r["ids"], r["n_ids"] * int(r["width"][-1]), "zstd"), r["width"]), lengths))
                yield pa.record_batch({"part": pa.array([r["part"]], pa.int32()), "run": pa.array([r["run"]], pa.int32()), "file": [f"{target}/{name}"], "n_docs": [table.num_rows], "n_ids": [r["n_ids"]]})

    files = runs.select("part", "run", "docs", "width", "ids", "n_ids").mapInArrow(write, "part int, run int, file string, n_docs long, n_ids long")
    files = write_table(files, f"{folder}/files")
    before = Window.orderBy("part", "run").rowsBetween(Window.unboundedPreceding, -1)  # a row per file only
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame, doc_id_type: str = "bigint") -> DataFrame:
    """Every document of ``files``: where its ids start in the corpus, how many they are, and their CRC-32 as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                store, path = _file_system(name)
                with store.open_input_stream(path) as source:
                    docs, ids = unpack_file(source.read())
                sizes = docs["n_tokens"].to_numpy()
                ends = np.cumsum(sizes)
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.record_batch({"doc_id": docs["doc_id"].combine_chunks(), "start": start + ends - sizes, "n_tokens": sizes, "ids_crc32": pa.array(sums, pa.int64())})

    spread = files.select("file", "start").repartition(max(1, min(files.count(), MAX_READERS)))
    return spread.mapInArrow(read, f"doc_id {doc_id_type}, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, tables_dir: str, vocabulary: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and return what they hold, read back from them."""
    docs = read_table(spark, tables_dir, "documents")
    files = write_token_files(docs, output_dir(spark, "token_files", out_dir), vocabulary or default_vocabulary())
    return read_token_files(files, docs.schema["doc_id"].dataType.simpleString())
