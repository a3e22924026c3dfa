"""Find stretches of words that repeat with a period, and collapse each to its first period.

A run is a maximal stretch of consecutive words in which words one period apart are equal. The operator looks at each
text's suffixes by falling length of their common prefixes, as Kruskal's algorithm looks at edges: suffixes that share
so many words are united into classes (union-find), and each class keeps its start positions in order. Wherever a union
makes two positions neighbours that lie no further apart than the words they share, the text repeats itself there, which
seeds a run. Seeds are then widened as far as the period holds. Every run shows up this way: between its first word and
the word one period later, no other position can share as many words.

Texts are independent, so Spark spreads them over tasks; nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words and at least so many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Positions are kept in sorted blocks of at most so many, so adding one never moves a long list.
BLOCK = 1024

_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Positions:
    """An ordered set of positions."""

    def __init__(self, first: int):
        self.blocks, self.firsts, self.size = [[first]], [first], 1

    def __iter__(self) -> Iterator[int]:
        return (x for block in self.blocks for x in block)

    def add(self, x: int) -> tuple[int | None, int | None]:
        """Add ``x``; returns the positions just before and just after it."""
        k = max(0, bisect_left(self.firsts, x) - 1)
        block = self.blocks[k]
        insort(block, x)
        at = bisect_left(block, x)
        before = block[at - 1] if at else None
        after = block[at + 1] if at + 1 < len(block) else self.firsts[k + 1] if k + 1 < len(self.firsts) else None
        self.firsts[k] = block[0]
        if len(block) > BLOCK:
            self.blocks[k : k + 1] = block[: BLOCK // 2], block[BLOCK // 2 :]
            self.firsts[k : k + 1] = block[0], block[BLOCK // 2]
        self.size += 1
        return before, after


def _may_repeat(words: np.ndarray, shared: int) -> bool:
    """Whether two stretches of ``shared`` words may be equal; never False if two are."""
    if len(words) <= shared:
        return False
    keys, width = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1), 1
    while width < shared:  # the hash of a stretch from those of two overlapping halves
        step = min(width, shared - width)
        keys = (keys[:-step] ^ (keys[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + keys[step:]
        width += step
    keys.sort()
    return bool((keys[1:] == keys[:-1]).any())


def _shared_prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in sorted order, and how many words each shares with the one before it (the first: 0)."""
    n = len(words)
    ranks, width = [np.unique(words, return_inverse=True)[1].astype(np.int64)], 1
    while width < n and ranks[-1].max() < n - 1:
        second = np.zeros(n, np.int64)
        second[: n - width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + second, return_inverse=True)[1])
        width *= 2
    order = np.argsort(ranks[-1], kind="stable")
    one, two = order[1:].copy(), order[:-1].copy()
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):  # equal ranks at a level: that many more words are equal
        inside = np.flatnonzero((one < n) & (two < n))
        equal = inside[ranks[level][one[inside]] == ranks[level][two[inside]]]
        one[equal] += 1 << level
        two[equal] += 1 << level
        shared[equal] += 1 << level
    return order, np.r_[0, shared]


def _seeds(words: np.ndarray, least: int) -> set[tuple[int, int]]:
    """(period, position) where the text repeats itself, from unions of suffixes that share ``least`` words or more."""
    order, shared = _shared_prefixes(words)
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent: dict[int, int] = {}
    classes: dict[int, Positions] = {}
    seeds = set()

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for a, b, reach in zip(order[edges - 1].tolist(), order[edges].tolist(), shared[edges].tolist(), strict=True):
        small, large = root(a), root(b)
        ones, others = classes.pop(small, None) or Positions(small), classes.pop(large, None) or Positions(large)
        if ones.size > others.size:
            small, large, ones, others = large, small, others, ones
        for x in ones:
            before, after = others.add(x)
            if before is not None and x - before <= reach:
                seeds.add((x - before, before))
            if after is not None and after - x <= reach:
                seeds.add((after - x, x))
        parent[small] = large
        classes[large] = others
    return seeds


def _matching(words: bytes, a: int, b: int, most: int, step: int) -> int:
    """How many of up to ``most`` words are equal going from ``a`` and ``b`` in direction ``step`` (1 or -1)."""
    same, jump = 0, 64
    while same < most:
        n = min(jump, most - same)
        i, j = (a + same, b + same) if step > 0 else (a - same - n + 1, b - same - n + 1)
        if words[4 * i : 4 * (i + n)] == words[4 * j : 4 * (j + n)]:
            same, jump = same + n, jump * 2
        elif n == 1:
            break
        else:
            jump = n // 2
            most = min(most, same + n)
    return same


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a text given as word numbers, by start, then period."""
    least = min_words - min_words // min_periods  # words that a run shares with itself one period later
    if not _may_repeat(words, least):
        return []
    n, raw = len(words), words.astype("<u4").tobytes()
    runs: dict[tuple[int, int], int] = {}
    last, end = 0, 0
    for period, at in sorted(_seeds(words, least)):
        if period == last and at + period < end:
            continue  # inside the run found just before
        start = at - _matching(raw, at - 1, at + period - 1, at, -1)
        last, end = period, at + period + _matching(raw, at, at + period, n - at - period, 1)
        runs.setdefault((start, end), period)  # seeds come by period, so the smallest stays
    return sorted((s, e - s, p) for (s, e), p in runs.items() if e - s >= max(min_words, min_periods * p))


def collapse(text: str | None, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words joined by single spaces without those after any run's first period.

    ``min_periods`` must be at least 2.
    """
    split = (text or "").encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for w in split), np.int64, len(split))
    runs = find_runs(words, min_words, min_periods)
    if runs:
        keep = np.ones(len(split), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        split = [split[i] for i in np.flatnonzero(keep)]
    return runs, b" ".join(split).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``row`` (the whole row of ``docs``), ``runs`` (start, length, period; word numbers from 0), ``longest`` and ``collapsed``.

    ``longest`` is the run with the most periods; of equal ones the first, then the one of smallest period; null without
    runs. Null, empty and blank texts have no words, so no runs and an empty ``collapsed``. Each row is judged on its own:
    null keys, repeated rows and extra columns make no difference, and an empty table gives an empty result.
    """

    def find(texts: pa.Array) -> pa.Array:
        found, left, longest = [], [], []
        for text in texts:
            runs, rest = collapse(text.as_py(), min_words, min_periods)
            found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            left.append(rest)
            longest.append(max(range(len(runs)), key=lambda i: (Fraction(runs[i][1], runs[i][2]), -i)) if runs else None)
        columns = [pa.array(found, _RUN), pa.array(longest, pa.int32()), pa.array(left, pa.string())]
        return pa.StructArray.from_arrays(columns, ["runs", "best", "collapsed"])

    layout = "runs array<struct<start:long,length:long,period:long>>, best int, collapsed string"
    rows = docs.select(F.struct("*").alias("row"), F.arrow_udf(find, layout)("text").alias("found"))
    return rows.select("row", "found.runs", F.get("found.runs", F.col("found.best")).alias("longest"), "found.collapsed")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with the most periods, and digests of all runs and of what is left."""
    rows = collapse_runs(docs.select("doc_id", "text"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return rows.select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
