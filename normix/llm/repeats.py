"""Stretches of a text that repeat the same words over and over, and the text with each repeated once.

A run is a stretch of words with a period: words that many places apart are the
same. It is at least twice as long as its smallest period, at least
``SHORTEST`` words long, and no neighbouring word continues it. A run of period
``p`` covers two neighbouring multiples of ``p``, so all runs are found by
comparing the words at such places and asking how far the match reaches to both
sides (:mod:`normix.llm.shared_prefixes`). The time grows with n log n in the
words of a text. Texts are searched together, some hundred thousand words at a
time; a longer text has a turn of its own.

Words are parted by ASCII white space. Null and empty texts have no words, no
runs and an empty collapsed text. Rows are searched one by one, repeated ones
and those without ``doc_id`` too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normix.llm.shared_prefixes import SharedPrefixes, matching

SHORTEST = 12
WORDS_AT_ONCE = 300_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _repeating_pairs(x: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i``, multiples of a period ``p``, where enough words for a run are the same as ``p`` words later."""
    found = []
    for p in range(1, longest // 2 + 1):
        every = x[::p]
        found.append(np.flatnonzero(every[1:] == every[:-1]) * p)
    i, p = np.concatenate(found), np.repeat(np.arange(1, len(found) + 1), [len(f) for f in found])
    enough = np.full(len(i), SHORTEST // 2)  # a run reaches this far beyond its first period
    near = matching(x, i, i + p, enough) + matching(x, i - 1, i + p - 1, enough, -1) >= enough
    return i[near], p[near]


def find_runs(docs: list[np.ndarray]) -> list[np.ndarray]:
    """Start, length and smallest period of all runs of each document, by start and period; words are numbers from 0."""
    lengths = np.array([len(d) for d in docs])
    none = [np.empty((0, 3), np.int64)] * len(docs)
    if lengths.max(initial=0) < SHORTEST:
        return none
    apart = -1 - np.arange(len(docs) + 1)
    x = np.concatenate([apart[:1], *(part for d, end in zip(docs, apart[1:]) for part in (d, [end]))])
    starts = 1 + np.concatenate([[0], np.cumsum(lengths + 1)])
    i, p = _repeating_pairs(x, int(lengths.max()))
    of = np.searchsorted(starts, i, "right") - 1
    within = i + p < starts[of + 1]  # two texts may share a passage
    i, p, of = i[within], p[within], of[within]
    if not len(i):
        return none
    # Only texts with such places are sorted.
    chosen = np.unique(of)
    x = np.concatenate([x[:1], *(x[starts[d] : starts[d + 1]] for d in chosen)])
    moved = 1 + np.concatenate([[0], np.cumsum(lengths[chosen] + 1)])
    i = i - starts[of] + moved[np.searchsorted(chosen, of)]
    longest = int(lengths[chosen].max())
    after = SharedPrefixes(x, longest).lengths(i, i + p)
    before = SharedPrefixes(x[::-1], longest).lengths(len(x) - i, len(x) - i - p)
    start, length = i - before, before + p + after
    keep = length >= np.maximum(SHORTEST, 2 * p)
    runs = np.column_stack([start, length, p])[keep]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)  # longer periods of the same stretch are multiples
    runs = runs[first]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    ends = np.searchsorted(runs[:, 0], moved)
    for d, at, a, b in zip(chosen, moved, ends[:-1], ends[1:]):
        none[d] = runs[a:b] - [at, 0, 0]
    return none


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text without the words that a run holds after its first period."""
    if len(runs):
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
        np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
    return b" ".join(words)


def repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, all ``runs`` (``start`` from 0, ``length``, ``period``, in words) and the ``collapsed`` text of each row."""

    def search(batch: pa.RecordBatch, rows: list[int]) -> pa.RecordBatch:
        number: dict = defaultdict(count().__next__)
        texts = [(t or b"").split() for t in batch["text"].take(pa.array(rows)).cast(pa.binary()).to_pylist()]
        runs = find_runs([np.fromiter(map(number.__getitem__, t), np.int64, len(t)) for t in texts])
        flat = np.concatenate(runs)
        lists = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, runs)]).astype(np.int32), pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(RUN))
        )
        collapsed = pa.array([_without_repeats(t, r) for t, r in zip(texts, runs)], pa.binary()).cast(pa.string())
        return pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(rows)), "runs": lists, "collapsed": collapsed})

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].fill_null(0).to_numpy()
            rows, held = [], 0
            for row in np.argsort(sizes, kind="stable").tolist():  # texts of one size share their periods
                rows.append(row)
                held += int(sizes[row]) // 6
                if held >= WORDS_AT_ONCE:
                    yield search(batch, rows)
                    rows, held = [], 0
            if rows:
                yield search(batch, rows)

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.length("text").alias("size"))
    return rows.mapInArrow(search_all, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def describe_repeats(docs: DataFrame) -> DataFrame:
    """Each row's number of runs, its longest one (of equals the first) and checksums of all runs and of the collapsed text.

    ``exponent_milli`` is how often the longest run repeats its period, in
    thousandths. Without a run its columns are null.
    """
    order = lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    longest = F.array_max(F.transform("runs", order))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    found = repeats(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
