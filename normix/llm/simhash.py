"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints that differ in at most four bits share at least four of
their eight bytes, each at its place. The index lists fingerprints under groups
of three bytes with their positions, chosen so that any four shared bytes hold
one of the groups: a list under one byte would have a 256th of all documents.
Fingerprints of one list that share enough bytes are compared bit by bit.

Null or empty texts, and texts of white space, have fingerprint 0 and are
linked like any other. Rows with equal ``doc_id`` are separate members of their
group. A group whose rows all lack a ``doc_id`` has a null ``component_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.llm.components import connected_components
from normix.session import broadcast_if_small, output_dir, read_table, stored, write_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# A longer list is compared block by block, each pair of blocks on its own.
LONGEST_LIST = 20_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, lower-cased in A to Z."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist())], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.uint32) * 2 > len(hashes)).tobytes(), "big")


def byte_groups() -> list[tuple[int, int, int]]:
    """Groups of three of the eight byte positions, one of which lies in any four positions.

    The positions are dealt to three hands; a group has all three in one hand,
    or two in one and one in the next.
    """
    hand = [0, 0, 0, 1, 1, 1, 2, 2]
    held = {(0, 0, 0), (1, 1, 1), (0, 0, 1), (1, 1, 2), (0, 2, 2)}
    return [g for g in combinations(range(8), 3) if tuple(sorted(hand[p] for p in g)) in held]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the members ``a`` and ``b`` of each link one root, the smaller."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def _links(key: np.ndarray, prints: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """A link from each fingerprint to the first one that it reaches in its list; lists are runs of equal ``key``."""
    root, step = np.arange(len(key)), 1
    at = np.flatnonzero(key[1:] == key[:-1])
    while len(at):
        differing = prints[at] ^ prints[at + step]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = np.flatnonzero(shared >= 8 - max_distance)
        near = at[near[np.bitwise_count(differing[near]) <= max_distance]]
        _join(root, near, near + step)
        step += 1
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
    linked = np.flatnonzero(root != np.arange(len(key)))
    return pa.record_batch({"a": prints[linked].view(np.int64), "b": prints[root[linked]].view(np.int64)})


def split_long_lists(lists: DataFrame, longest: int) -> DataFrame:
    """The ``lists`` (``key``, ``fingerprint``) with those over ``longest`` replaced by lists of two of their blocks each.

    Any two fingerprints of a list are still together in one, so that no link is lost.
    """
    long = stored(lists.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > longest))
    if long.isEmpty():
        return lists
    blocks = F.ceil(2 * F.col("n") / F.lit(longest)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    blocked = lists.join(broadcast_if_small(long.select("key", blocks.alias("blocks"))), "key", "left").withColumn("own", own)
    others = F.when(F.col("blocks").isNull(), F.array(F.lit(None).cast("int"))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = blocked.select("key", "fingerprint", "own", F.explode(others).alias("other"))
    # A long list has two blocks or more, so that a block's own fingerprints meet in each of its pairs.
    pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return paired.where("other IS NULL OR own != other").select(F.when(F.col("other").isNull(), F.col("key")).otherwise(pair).alias("key"), "fingerprint")


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, longest: int = LONGEST_LIST) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``fingerprint``) with few differing bits."""
    if not 0 <= max_distance <= 4:
        raise ValueError("fingerprints are found by shared bytes up to 4 differing bits")
    masks = [sum(0xFF << 8 * p for p in group) for group in byte_groups()]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            key = np.concatenate([key, batch["key"].to_numpy()])
            own = np.concatenate([own, batch["fingerprint"].to_numpy().view(np.uint64)])
            if len(key):
                whole = int(np.searchsorted(key, key[-1]))  # the last list may go on in the next batch
                yield _links(key[:whole], own[:whole], max_distance)
                key, own = key[whole:], own[whole:]
        yield _links(key, own, max_distance)

    lists = split_long_lists(prints.select(F.explode(keys).alias("key"), "fingerprint"), longest)
    return lists.repartition("key").sortWithinPartitions("key", "fingerprint").mapInArrow(link, "a long, b long")


def group_near_copies(docs: DataFrame, folder: str, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` reached by links.

    Equal fingerprints are one member of the graph, so copies cost one row each.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    rows = write_table(docs.select("doc_id", fingerprint("text").alias("fingerprint")), f"{folder}/fingerprints")
    prints = write_table(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), f"{folder}/distinct")
    groups = connected_components(near_fingerprints(prints, max_distance), folder)
    members = prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    found = members.join(least, "component").select("fingerprint", "component_id")
    return rows.join(found, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose ``doc_id`` is the smallest of their group, all columns unchanged.

    Of rows with equal ``doc_id`` one stays. Rows without a ``doc_id`` can't
    stand for a group and stay as they are.
    """
    groups = write_table(group_near_copies(docs, folder), f"{folder}/groups")
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("least")).where("doc_id = least")
    single, repeated = (docs.join(ids.where(which).select("doc_id"), "doc_id", "left_semi") for which in ("rows = 1", "rows > 1"))
    return single.unionByName(repeated.dropDuplicates(["doc_id"])).unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def run_near_copies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group the near copies of the whole ``documents`` table."""
    return group_near_copies(read_table(spark, tables_dir, "documents"), output_dir(spark, "near_copies", out_dir))
