"""Remove passages that already occur earlier in the corpus, with a sampled suffix array.

A window of ``WINDOW`` bytes goes if it also starts earlier. The suffix array is sampled: among the grams of a window
the one with the least hash is its anchor, so equal windows have equal anchors at equal offsets, and only suffixes at
anchors need sorting. An anchor stands for a stretch of windows. Stretches with equal content are settled by a hash and
an independent cryptographic digest of their bytes: all but the first go whole. Where equal anchors have different surroundings, the text decides: the texts
after the anchors and, reversed, before them are suffix-sorted. Prefix polynomial hashes and binary search give the
common length of two suffixes in logarithmic time, mergesort puts them in order, and the bytes of neighbours verify
the hashes. Two windows are equal just when both sorts place them in one class at the depth each side needs.

At the edge of a passage that very many texts hold, one anchor has as many surroundings. Such crowded anchors are never
sorted together: each of their windows is dealt out by a digest of its own bytes, so that no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.tables import documents, stored, text_or_empty

#: Bytes in a repeated passage, and in the grams that may anchor it.
WINDOW, GRAM = 100, 32
OFFSETS = WINDOW - GRAM + 1
#: Texts are hashed in groups of so many bytes, and suffixes sorted in groups of at least so many.
GROUP_BYTES, GROUP_SUFFIXES = 2**20, 2**15
#: A stretch is packed as anchor position, bytes before the anchor and windows less one.
_SHIFT = 2**7


class PrefixHashes:
    """Polynomial hashes of every substring of ``data``, modulo 2 ** 64."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        random = np.random.RandomState(seed)
        base = int(random.randint(2**40, 2**60)) * 8 + 5
        values = random.randint(1, 2**62, 256).astype(np.uint64)[data]
        powers = np.full(len(data) + 1, base, np.uint64)
        self.undo = np.full(len(data) + 1, pow(base, -1, 2**64), np.uint64)
        powers[0] = self.undo[0] = 1
        self.undo = np.cumprod(self.undo)
        self.sums = np.r_[np.uint64(0), np.cumsum(values * np.cumprod(powers)[:-1])]

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.undo[starts]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Stretches of windows with a common anchor: text number, anchor hash, content hash, digest and packed place."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 5
    hashes = PrefixHashes(data)
    grams = _mixed(hashes.of(np.arange(len(data) - GRAM + 1), GRAM))
    least, where, reach = grams, np.arange(len(grams)), 1
    while reach < OFFSETS:  # the first least gram among ever more offsets
        step = min(reach, OFFSETS - reach)
        smaller = least[step:] < least[:-step]
        least, where = np.where(smaller, least[step:], least[:-step]), np.where(smaller, where[step:], where[:-step])
        reach += step
    ends = np.cumsum(lengths)
    number = np.repeat(np.arange(len(texts)), np.maximum(0, lengths))
    starts = np.flatnonzero(np.arange(len(where)) + WINDOW <= ends[number[: len(where)]])  # windows inside one text
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    anchors, of_text = where[starts], number[starts]
    first = np.r_[0, np.flatnonzero((np.diff(anchors) != 0) | (np.diff(of_text) != 0)) + 1]
    windows = np.diff(np.r_[first, len(starts)])
    begin, anchor, of_text = starts[first], anchors[first], of_text[first]
    before = anchor - begin
    content = _mixed(hashes.of(begin, windows - 1 + WINDOW) + (before * _SHIFT + windows).astype(np.uint64))
    digests = b"".join(blake2b(joined[a:b], digest_size=8).digest() for a, b in zip(begin.tolist(), (begin + windows - 1 + WINDOW).tolist(), strict=True))
    place = ((anchor - (ends - lengths)[of_text]) * _SHIFT + before) * _SHIFT + windows - 1
    return of_text, grams[anchor].view(np.int64), content.view(np.int64), np.frombuffer(digests, np.int64), place


def suffix_sort(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order within their groups (which lie together), and the bytes each shares with the one before; -1 at a group's start."""
    for seed in range(1, 100):
        hashes = PrefixHashes(data, seed)

        def common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            low, high = np.zeros(len(x), np.int64), np.minimum(lengths[x], lengths[y])
            while (low < high).any():
                middle = (low + high + 1) // 2
                same = hashes.of(starts[x], middle) == hashes.of(starts[y], middle)
                low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
            return low

        def next_byte(x: np.ndarray, at: np.ndarray) -> np.ndarray:
            inside = at < lengths[x]
            return np.where(inside, data[np.where(inside, starts[x] + at, 0)].astype(np.int64), -1)

        edges = np.r_[0, np.flatnonzero(np.diff(groups)) + 1, len(groups)]
        size = np.repeat(np.diff(edges), np.diff(edges))
        start = np.repeat(edges[:-1], np.diff(edges))
        order, width = np.arange(len(groups)), 1
        while width < size.max():  # mergesort: an element's place is its own rank plus its rank in the other run
            at = np.flatnonzero(size > width)
            inner = at - start[at]
            run = inner // width
            other = (run ^ 1) * width
            low = np.minimum(other, size[at])
            high = np.minimum(other + width, size[at])
            begin, late = low.copy(), run % 2 == 1
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                x, y = order[at[open_]], order[start[at[open_]] + middle]
                shared = common(x, y)
                a, b = next_byte(x, shared), next_byte(y, shared)
                right = (b < a) | ((a == b) & late[open_])
                low[open_] = np.where(right, middle + 1, low[open_])
                high[open_] = np.where(right, high[open_], middle)
            target = start[at] + run // 2 * 2 * width + inner % width + low - begin
            merged = order.copy()
            merged[target] = order[at]
            order, width = merged, width * 2
        shared = np.full(len(order), -1)
        inside = np.flatnonzero(np.arange(len(order)) != start)
        shared[inside] = common(order[inside - 1], order[inside])
        # verify the hashes: neighbours must really share these bytes
        flat = np.repeat(inside, shared[inside])
        step = np.arange(len(flat)) - np.repeat(np.cumsum(shared[inside]) - shared[inside], shared[inside])
        if (data[starts[order[flat - 1]] + step] == data[starts[order[flat]] + step]).all():
            return order, shared
    raise ValueError("prefix hashes keep colliding")


def repeated_windows(groups: np.ndarray, before: np.ndarray, windows: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For stretches in corpus order within each anchor: which of the windows, by bytes before the anchor, occur earlier."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    anchors = np.cumsum(lengths) - lengths + before
    sides = ((data, anchors, lengths - before), (data[::-1], len(data) - anchors, before))
    ranked = [suffix_sort(np.ascontiguousarray(d), s, n, groups) for d, s, n in sides]
    gone = np.zeros((len(texts), OFFSETS), bool)
    for offset in range(OFFSETS):
        own = np.flatnonzero((offset <= before) & (offset > before - windows))
        classes = []
        for (order, shared), depth in zip(ranked, (WINDOW - offset, offset), strict=True):
            of = np.empty(len(texts), np.int64)
            of[order] = np.cumsum(shared < depth)
            classes.append(of[own])
        _, first = np.unique(classes[0] * (len(texts) + 1) + classes[1], return_index=True)
        gone[own, offset] = True
        gone[own[first], offset] = False
    return gone


_PLACE = ["doc_id", "tie", "place"]
_SPANS = "doc_id long, tie long, first long, last long"
_CONTENT = ["anchor", "content", "digest"]
_FOUND = "anchor long, content long, digest long, doc_id long, tie long, place long, state byte"
#: What is known of a stretch: nothing yet, that all its windows occur earlier, or that its anchor is crowded.
_OPEN, _REPEAT, _CROWDED = range(3)


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Tables of at least ``least`` rows (but for the last) that never part rows of equal, sorted ``anchor``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) > least:
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _same_content(anchor: np.ndarray, content: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Which stretches have the content of the one before."""
    same = np.zeros(len(anchor), bool)
    same[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1]) & (digest[1:] == digest[:-1])
    return same


def _repeats(anchor: np.ndarray, content: np.ndarray, digest: np.ndarray, doc_id: np.ndarray, tie: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Of stretches in this order of columns: which have an equal one at an earlier place."""
    same = _same_content(anchor, content, digest)
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(anchor))))
    return same & ((doc_id != doc_id[first]) | (tie != tie[first]) | (place != place[first]))


def _spread(anchor: np.ndarray, content: np.ndarray, digest: np.ndarray, doc_id: np.ndarray, tie: np.ndarray, place: np.ndarray, state: np.ndarray) -> pa.RecordBatch:
    """Rows of stretches. A random anchor spreads those that are not open, so that they do not meet in one task."""
    random = _mixed(np.arange(len(anchor)).astype(np.uint64) + content.view(np.uint64)).view(np.int64)
    anchor = np.where(state == _OPEN, anchor, random)
    return pa.record_batch({"anchor": anchor, "content": content, "digest": digest, "doc_id": doc_id, "tie": tie, "place": place, "state": state.astype(np.int8)})


def _find_stretches(batches: Iterator[pa.RecordBatch], crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    def rows(keys: list, texts: list[bytes]) -> pa.RecordBatch:
        number, anchor, content, digest, place = stretches(texts)
        ids, ties = (np.array(k, np.int64)[number] for k in zip(*keys, strict=True))
        order = np.lexsort((place, ties, ids, digest, content, anchor))
        anchor, content, digest, ids, ties, place = (x[order] for x in (anchor, content, digest, ids, ties, place))
        again = _repeats(anchor, content, digest, ids, ties, place)
        return _spread(anchor, content, digest, ids, ties, place, np.where(again, _REPEAT, np.where(np.isin(anchor, crowded), _CROWDED, _OPEN)))

    keys, texts, size = [], [], 0
    for batch in batches:
        for doc_id, tie, text in zip(*batch.columns, strict=True):
            keys.append((doc_id.as_py(), tie.as_py()))
            texts.append(text.as_buffer().to_pybytes() if len(text.as_py()) else b"")
            size += len(texts[-1])
            if size > GROUP_BYTES:
                yield rows(keys, texts)
                keys, texts, size = [], [], 0
    if keys:
        yield rows(keys, texts)


def _part_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the given stretches as a stretch of its own, anchored by its digest; runs that occur earlier in the batch stay whole."""
    for batch in batches:
        doc_id, tie, place = (batch[c].to_numpy() for c in _PLACE)
        windows, begin = place % _SHIFT + 1, place // _SHIFT**2 - place // _SHIFT % _SHIFT
        texts = batch["bytes"].to_pylist()
        digests = b"".join(blake2b(t[i : i + WINDOW], digest_size=24).digest() for t, n in zip(texts, windows.tolist(), strict=True) for i in range(n))
        anchor, content, digest = np.frombuffer(digests, np.int64).reshape(-1, 3).T
        row = np.repeat(np.arange(len(texts)), windows)
        start = begin[row] + np.arange(len(row)) - (np.cumsum(windows) - windows)[row]
        order = np.lexsort((start, tie[row], doc_id[row], digest, content, anchor))
        again = np.empty(len(row), bool)
        again[order] = _repeats(*(x[order] for x in (anchor, content, digest, doc_id[row], tie[row], start)))
        first = np.flatnonzero(~(again & np.r_[False, again[:-1] & (row[1:] == row[:-1])]))
        more = np.diff(np.r_[first, len(row)]) - 1
        row, again = row[first], again[first]
        yield _spread(anchor[first], content[first], digest[first], doc_id[row], tie[row], start[first] * _SHIFT**2 + more, np.where(again, _REPEAT, _OPEN))


def _settle_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stretches sorted by anchor, content and place: repeats, crowded ones, and open ones whose anchor has other content too."""
    for table in _whole_groups(batches, 2**16):
        anchor, content, digest, doc_id, tie, place, state = (table[c].to_numpy() for c in (*_CONTENT, *_PLACE, "state"))
        state = np.where(_repeats(anchor, content, digest, doc_id, tie, place), _REPEAT, state)
        same_anchor = np.r_[False, anchor[1:] == anchor[:-1]]
        same = _same_content(anchor, content, digest)
        group = np.cumsum(~same_anchor) - 1
        contested = ~same & (np.bincount(group, ~same)[group] > 1)
        keep = np.flatnonzero((state != _OPEN) | contested)
        yield pa.record_batch({"anchor": anchor[keep], "doc_id": doc_id[keep], "tie": tie[keep], "place": place[keep], "state": state[keep].astype(np.int8)})


def _settle_contested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows among stretches sorted by anchor and place, from their texts."""
    for table in _whole_groups(batches, GROUP_SUFFIXES):
        anchor, doc_id, tie, place = (table[c].to_numpy() for c in ("anchor", *_PLACE))
        before, windows, at = place // _SHIFT % _SHIFT, place % _SHIFT + 1, place // _SHIFT**2
        gone = repeated_windows(anchor, before, windows, table["bytes"].to_pylist())
        edges = np.diff(np.pad(gone, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, low), (_, high) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        yield pa.record_batch({"doc_id": doc_id[row], "tie": tie[row], "first": at[row] - high + 1, "last": at[row] - low + WINDOW})


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs of the bytes that ``spans`` cover."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find_stretches(texts: DataFrame, sample: int, crowd: int) -> DataFrame:
    """The stretches of ``texts``. An anchor is crowded if one in ``sample`` texts shows over ``crowd`` contents of it."""

    def find(texts: DataFrame, crowded: np.ndarray) -> DataFrame:
        shared = texts.sparkSession.sparkContext.broadcast(crowded)
        return texts.mapInArrow(lambda batches: _find_stretches(batches, shared.value), _FOUND)

    some = find(texts.where(F.pmod(F.xxhash64("doc_id", "tie"), F.lit(sample)) == 0), np.zeros(0, np.int64))
    contents = some.where(F.col("state") == _OPEN).select(*_CONTENT).distinct().groupBy("anchor").count()
    return find(texts, contents.where(F.col("count") > crowd).select("anchor").toArrow()["anchor"].to_numpy())


def remove_repeats(docs: DataFrame, sample: int = 64, crowd: int = 256) -> DataFrame:
    """doc_id, ``kept`` (the bytes that stay) and ``removed`` (maximal spans of bytes) of each document.

    Earlier means a smaller doc_id, or an earlier start in the same document. Overlaps count, and windows are judged on
    the input. A null text is empty. Null doc_ids come last; different texts of one doc_id are ordered by a hash, and
    equal rows get equal results. An empty table gives an empty result. ``sample`` and ``crowd`` say which anchors are
    crowded; they change how the work is dealt out, not the result.
    """
    last = F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id")
    texts = docs.select(last, F.xxhash64("text").alias("tie"), text_or_empty().cast("binary").alias("bytes"))

    def settle(found: DataFrame) -> DataFrame:
        found = found.repartition("anchor").sortWithinPartitions(*_CONTENT, *_PLACE)
        return found.mapInArrow(_settle_equal, "anchor long, doc_id long, tie long, place long, state byte")

    settled = stored(settle(find_stretches(texts, sample, crowd)), "stretches")
    # equal rows must not repeat each other, so they are one until the end
    once = texts.groupBy("doc_id", "tie").agg(F.first("bytes").alias("bytes"), F.count("*").alias("copies"))
    at, before, windows = (F.floor(F.col("place") / _SHIFT**2), F.floor(F.col("place") / _SHIFT) % _SHIFT, F.col("place") % _SHIFT + 1)

    def pieces(state: int) -> DataFrame:
        """The stretches of a state with their bytes."""
        of_text = settled.where(F.col("state") == state).groupBy("doc_id", "tie").agg(F.collect_list(F.struct("anchor", "place")).alias("stretch"))
        some = once.where("copies > 0")  # always so; with the same columns in use, all joins share one shuffle of the texts
        rows = some.join(of_text, ["doc_id", "tie"]).select("doc_id", "tie", "bytes", F.explode("stretch").alias("s")).select("doc_id", "tie", "s.*", "bytes")
        cut = F.substring(F.col("bytes"), (at - before + 1).cast("int"), (windows - 1 + WINDOW).cast("int"))
        return rows.select("anchor", *_PLACE, cut.alias("bytes"))

    whole = settled
    if not settled.where(F.col("state") == _CROWDED).isEmpty():
        whole = whole.unionByName(settle(pieces(_CROWDED).mapInArrow(_part_windows, _FOUND)))
    whole = whole.where(F.col("state") == _REPEAT).select("doc_id", "tie", (at - before).alias("first"), (at - before + windows - 1 + WINDOW).alias("last"))
    contested = pieces(_OPEN).repartition("anchor").sortWithinPartitions("anchor", *_PLACE)
    spans = whole.unionByName(contested.mapInArrow(_settle_contested, _SPANS))

    spans = spans.groupBy("doc_id", "tie").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, found in zip(texts, spans, strict=True):
            text = text.as_py()
            merged = merge_spans([(s["first"], s["last"]) for s in found.as_py() or []])
            ends = [0, *(e for _, e in merged)]
            kept.append(b"".join(text[a:b] for a, b in zip(ends, [*(s for s, _ in merged), len(text)], strict=True)))
            removed.append([{"first": a, "last": b} for a, b in merged])
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, kind)], ["kept", "removed"])

    result = F.arrow_udf(keep, "kept binary, removed array<struct<first: long, last: long>>")("bytes", "spans").alias("r")
    rows = once.join(spans, ["doc_id", "tie"], "left").select(F.nullif("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "copies", result)
    return rows.select("doc_id", "r", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc_id", "r.*")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many repeat an earlier passage, in how many runs, and a digest of what stays."""
    rows = remove_repeats(documents(spark, data_dir))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["last"] - s["first"])
    return rows.select(
        "doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
