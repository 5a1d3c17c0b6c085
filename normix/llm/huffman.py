"""Canonical Huffman coding of integer ids with a longest code, vectorised over whole files.

Codes are written most significant bit first. A file's ids form blocks of equal
size whose first bit is recorded, so that all blocks are decoded side by side,
one id of each at a time, by looking up the next ``LONGEST_CODE`` bits in a table.
"""

from __future__ import annotations

from functools import reduce

import numpy as np

LONGEST_CODE = 16
# Ids coded in one step, which bounds the memory beside the ids and the bits.
IDS_AT_ONCE = 1 << 16


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits of each id's code, 0 for ids that never occur: the shortest total no code of which exceeds ``longest``.

    With more different ids than such codes exist, the limit is the next that is enough for them.

    Package-merge: at every level the ids' counts are merged with pairs from
    the level below; the cheapest ``2 n - 2`` items of the last level say how
    often each id takes one more bit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    longest = max(longest, len(used).bit_length())
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights, pairs, levels = counts[used].astype(np.int64), np.empty(0, np.int64), []
    for _ in range(longest):
        merged = np.concatenate([weights, pairs])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(used))
        merged = merged[order]
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for is_id in reversed(levels):
        ids = int(is_id[:take].sum())
        lengths[used[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: ascending by length, then by id."""
    order = _by_length(lengths)
    spans = np.uint64(1) << (np.uint64(64 - 1) - lengths[order].astype(np.uint64))
    starts = np.concatenate([[np.uint64(0)], np.cumsum(spans, dtype=np.uint64)[:-1]]) if len(order) else spans
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = starts >> (np.uint64(64 - 1) - lengths[order].astype(np.uint64))
    return codes


def _by_length(lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(lengths, kind="stable")
    return order[lengths[order] > 0]


def encode(ids: np.ndarray, lengths: np.ndarray, block: int) -> tuple[bytes, np.ndarray]:
    """The coded bits, and the bit at which each block of ``block`` ids begins."""
    if not len(ids):
        return b"", np.empty(0, np.uint64)
    codes, sizes = canonical_codes(lengths), lengths.astype(np.uint64)
    n_bits = int(lengths[ids].sum(dtype=np.uint64))
    out = np.zeros(n_bits // 32 + 2, np.uint32)
    block_starts, at = [], np.uint64(0)
    step = block * max(1, IDS_AT_ONCE // block)
    for i in range(0, len(ids), step):
        part = ids[i : i + step]
        bits = sizes[part]
        ends = np.cumsum(bits, dtype=np.uint64) + at
        starts = ends - bits
        # Each code lies in the 64 bits from the 32-bit word in which it begins.
        placed = codes[part] << (np.uint64(64) - bits - (starts & np.uint64(31)))
        word = (starts >> np.uint64(5)).astype(np.int64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        joined = np.bitwise_or.reduceat(placed, first)
        out[word[first]] |= (joined >> np.uint64(32)).astype(np.uint32)
        out[word[first] + 1] |= joined.astype(np.uint32)
        block_starts.append(starts[::block].copy())
        at = ends[-1]
    return out.astype(">u4").tobytes()[: (n_bits + 7) // 8], np.concatenate(block_starts)


def decode(data: bytes, n_ids: int, lengths: np.ndarray, starts: np.ndarray, block: int) -> np.ndarray:
    """The ``n_ids`` ids of ``data``, whose blocks begin at the bits ``starts``."""
    if not n_ids:
        return np.empty(0, np.uint32)
    longest = int(lengths.max())
    order = _by_length(lengths)
    table = np.repeat(order.astype(np.uint32), 1 << (longest - lengths[order].astype(np.int64)))
    table = np.concatenate([table, np.zeros((1 << longest) - len(table), np.uint32)])
    step = lengths.astype(np.int64)
    raw = np.frombuffer(data + bytes(8), np.uint8)
    # The 32 bits from each byte on.
    windows = reduce(lambda bits, i: bits << np.uint32(8) | raw[i : len(raw) - 3 + i], range(1, 4), raw[:-3].astype(np.uint32))
    at = starts.astype(np.int64)
    ids = np.zeros((len(at), block), np.uint32)
    for i in range(min(block, n_ids)):
        alive = len(at) - (i >= 1 + (n_ids - 1) % block)  # only the last block may be shorter
        p = at[:alive]
        found = table[(windows[p >> 3] >> (32 - longest - (p & 7))) & ((1 << longest) - 1)]
        ids[:alive, i] = found
        p += step[found]
    return ids.reshape(-1)[:n_ids]
