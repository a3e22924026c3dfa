"""Score documents with a hashed maximum-entropy language model trained on the corpus.

A word's probability is that of its class given the words before it, times that of the word within its class. Both are
softmaxes over the same features: the word before (n-gram) and, one further back, the class of the word before that
(skip). A pair of a context row and a word has a weight of its own, found by hashing.

Training reads the corpus once to count words and once to count what the features go with. The skip feature alone gives
a first distribution. The weights of the word before are then fitted to it by gradient updates, row by row of contexts;
the rows don't depend on each other, so Spark spreads them over the executors. The sizes of all tables follow the
corpus, up to bounds that let every task hold them. Words outside the table form one class of their own; their counts
come from a join, so no word is lost and no table outgrows a task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.tables import documents, stored

#: Most words that every task knows by themselves; all others are looked up by a join.
#: Rare words stay outside, so that their class shows how often new words come.
KNOWN_WORDS, MIN_COUNT = 2**16, 5
#: Classes of words; class 0 holds the words outside the table. Coarser groups of them serve as the skip feature.
CLASSES, SKIPS = 64, 8
#: Most context rows (one for each word before, as far as they go), and most weights of pairs of a row and a word.
CONTEXTS, PAIR_WEIGHTS = 4096, 2**22
#: Gradient rounds, context rows fitted at a time, and parts that the counts of words by skip group are cut into.
GRADIENT_ROUNDS, BLOCK_ROWS, SKIP_PARTS = 4, 32, 32
#: Counts that each feature is taken to have been seen besides, so that rare ones get small weights.
PRIOR = 2.0
#: The end of a text counts as a word; no real word holds a line break.
END = b"\n"
#: A task flushes its word counts at this size and reads texts in groups of about so many characters.
COUNTER_WORDS, GROUP_CHARS = 500_000, 2**20


class Vocabulary(NamedTuple):
    """The known words, numbered by class from 1, and the layout of the features. Number 0 stands for every other word."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    #: Context row of each word number; first cell and number of pair weights (a power of two) of each row.
    rows: np.ndarray
    starts: np.ndarray
    widths: np.ndarray


def words_of(text: str | None) -> list[bytes]:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    words.append(END)
    return words


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n, lang): how often each word occurs in ``docs``, and the language that uses it most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str | None, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, words in counts.items():
                yield pa.record_batch({"word": pa.array(words.keys(), pa.binary()), "lang": pa.array([lang] * len(words), pa.string()), "n": pa.array(words.values(), pa.int64())})
            counts.clear()

        for batch in batches:
            for text, lang in zip(*batch.columns, strict=True):
                counts.setdefault(lang.as_py(), Counter()).update(words_of(text.as_py()))
                if sum(map(len, counts.values())) > COUNTER_WORDS:
                    yield from flush()
        yield from flush()

    parts = docs.select("text", "lang").mapInArrow(count, "word binary, lang string, n long")
    by_language = parts.groupBy("word", "lang").agg(F.sum("n").alias("n"))
    return by_language.groupBy("word").agg(F.max_by("lang", "n").alias("lang"), F.sum("n").alias("n"))


def _power_of_two(n: np.ndarray | float) -> np.ndarray:
    """The largest power of two that isn't above ``n``."""
    return 1 << np.floor(np.log2(np.maximum(n, 1))).astype(np.int64)


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The most frequent words. Classes are runs of equal mass, sorted by language, then frequency."""
    frequent = counts.where((F.col("n") >= MIN_COUNT) | (F.col("word") == F.lit(END)))
    top = frequent.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    words, n, langs = top["word"].to_pylist(), np.array(top["n"].to_pylist(), np.int64), top["lang"].to_pylist()
    mass: Counter = Counter()
    for lang, c in zip(langs, n.tolist(), strict=True):
        mass[lang] += c
    place = {lang: i for i, (lang, _) in enumerate(mass.most_common())}
    order = np.lexsort((np.arange(len(words)), np.array([place[x] for x in langs], np.int64)))
    share = (np.cumsum(n[order]) - n[order]) / max(1, n.sum())
    classes = np.r_[0, 1 + (share * (CLASSES - 1)).astype(np.int64)]
    # frequent words have context rows of their own, the others share rows by hash; row 0 is that of unknown words
    n_rows = min(CONTEXTS, len(words) + 1)
    rank = np.r_[0, 1 + order]
    half = n_rows // 2
    rows = rank if n_rows > len(words) else np.where(rank < half, rank, half + rank * 40503 % (n_rows - half))
    counted = np.r_[0, n[order]]
    row_mass = np.bincount(rows, counted, n_rows) + 1
    whole = 2 * _power_of_two(len(words) + 1)  # enough for all words without collisions
    widths = np.clip(_power_of_two(PAIR_WEIGHTS * row_mass / row_mass.sum()), 8, whole) if whole * n_rows > PAIR_WEIGHTS else np.full(n_rows, whole)
    starts = np.r_[0, np.cumsum(SKIPS * CLASSES + widths)]
    return Vocabulary({words[j]: i + 1 for i, j in enumerate(order.tolist())}, counted, classes, rows, starts, widths)


def pair_cells(known: Vocabulary, rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The cells of the pair weights of context rows and words."""
    return known.starts[rows] + SKIPS * CLASSES + (numbers * 2654435761 & known.widths[rows] - 1)


def contexts(known: Vocabulary, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all texts, their context rows and skip groups, and text lengths."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    get = known.numbers.get
    numbers = np.fromiter((i for words in texts for i in map(get, words, repeat(0))), np.int64, int(lengths.sum()))
    end = known.numbers.get(END, 0)
    starts = np.cumsum(lengths) - lengths
    one, two = np.roll(numbers, 1), np.roll(numbers, 2)
    one[starts], two[starts] = end, end
    two[starts[lengths > 1] + 1] = end
    return numbers, known.rows[one], known.classes[two] * SKIPS // CLASSES, lengths


def in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[bytes]]]]:
    """(first column, words of the last) of rows in groups of about GROUP_CHARS."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(batch.num_columns - 1), strict=True):
            keys.append(key.as_py())
            texts.append(words_of(text.as_py()))
            size += 8 * len(texts[-1])
            if size > GROUP_CHARS:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def _part_edges(known: Vocabulary) -> np.ndarray:
    """Where the parts of the last cells, skip groups by words, begin and end."""
    return known.starts[-1] + np.arange(SKIP_PARTS + 1) * SKIPS * len(known.counts) // SKIP_PARTS


def count_events(docs: DataFrame, vocabulary) -> DataFrame:
    """(block, cells, counts): how often each feature goes with each class and word, in cells of one long array.

    The array holds, for each context row, its skip groups by classes and its pair weights; at its end, all skip groups by
    words. A block is BLOCK_ROWS context rows; the last SKIP_PARTS blocks are that end.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(**vocabulary.value)
        n_words = len(known.counts)
        counts = np.zeros(known.starts[-1] + SKIPS * n_words, np.int32)
        for _, texts in in_groups(batches):
            numbers, rows, skips, _ = contexts(known, texts)
            np.add.at(counts, known.starts[rows] + skips * CLASSES + known.classes[numbers], 1)
            np.add.at(counts, known.starts[-1] + skips * n_words + numbers, 1)
            inside = numbers > 0
            np.add.at(counts, pair_cells(known, rows[inside], numbers[inside]), 1)
        edges = [*known.starts[:-1:BLOCK_ROWS].tolist(), *_part_edges(known).tolist()]
        for block, (first, last) in enumerate(zip(edges, edges[1:], strict=False)):
            cells = np.flatnonzero(counts[first:last])
            yield pa.record_batch({
                "block": pa.array([block], pa.int32()),
                "cells": pa.array([cells.astype(np.int32).tobytes()], pa.binary()),
                "counts": pa.array([counts[first:last][cells].tobytes()], pa.binary()),
            })

    return docs.select("text").mapInArrow(count, "block int, cells binary, counts binary")


def _summed(batches: Iterator[pa.RecordBatch], size_of) -> dict[int, np.ndarray]:
    """The whole arrays of the blocks in ``batches``, one addition after another."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells, counts in zip(*batch.to_pydict().values(), strict=True):
            total = sums.setdefault(block, np.zeros(size_of(block)))
            total[np.frombuffer(cells, np.int32)] += np.frombuffer(counts, np.int32)
    return sums


def skip_shares(known: Vocabulary, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By the skip feature alone: the share of each class, and of each word in its class, per skip group."""
    by_class = lambda x: np.stack([np.bincount(known.classes, row, CLASSES) for row in np.atleast_2d(x)])
    n = by_class(counts) + 1e-9
    overall = (n.sum(axis=0) + PRIOR) / (n + PRIOR / SKIPS).sum()
    classes = (n + 20 * overall) / (n.sum(axis=1, keepdims=True) + 20 * overall.sum())
    of_class = known.counts / np.maximum(by_class(known.counts)[0], 1)[known.classes]
    words = (counts + 20 * of_class) / (n + 20)[:, known.classes]
    words[:, 0] = 1.0  # the join divides this class
    return classes / classes.sum(axis=1, keepdims=True), words


def fit_rows(known: Vocabulary, rows: np.ndarray, counts: np.ndarray, class_shares: np.ndarray, word_shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights of some neighbouring context ``rows`` to their ``counts``.

    Returns, per row, skip group and class, the natural log of the class's probability over the sum of its word terms;
    and the array of cells with the pair weights filled in.
    """
    first = known.starts[rows[0]]
    seen = np.stack([counts[s - first : s - first + SKIPS * CLASSES] for s in known.starts[rows]]).reshape(len(rows), SKIPS, CLASSES)
    step = lambda observed, expected: np.clip((observed - expected) / (expected + PRIOR), -0.5, 1.0)

    # which class: one weight per row and class
    weights = np.zeros((len(rows), 1, CLASSES))
    for i in range(GRADIENT_ROUNDS + 1):
        odds = class_shares * np.exp(weights)
        odds /= odds.sum(axis=2, keepdims=True)
        expected = (odds * seen.sum(axis=2, keepdims=True)).sum(axis=1, keepdims=True)
        observed = seen.sum(axis=1, keepdims=True)
        if i < GRADIENT_ROUNDS:
            weights += step(observed, expected) if i else np.log((observed + PRIOR) / (expected + PRIOR))

    # which word of the class: one weight per row and word, as far as hashing keeps them apart
    cells = (pair_cells(known, rows[:, None], np.arange(len(known.counts))) - first).astype(np.int32)
    edges = np.searchsorted(known.classes, np.arange(1, CLASSES + 1))
    weights, sums = np.zeros(len(counts), np.float32), np.ones((len(rows), SKIPS, CLASSES))
    shares, terms = word_shares.astype(np.float32), np.zeros(cells.shape, np.float32)
    for i in range(GRADIENT_ROUNDS + 1):
        factors = np.exp(weights)[cells]
        for c in range(1, CLASSES):
            own = slice(edges[c - 1], edges[c])
            if own.start < own.stop:
                sums[:, :, c] = factors[:, own] @ shares[:, own].T
                terms[:, own] = factors[:, own] * ((seen[:, :, c] / sums[:, :, c]).astype(np.float32) @ shares[:, own])
        if i < GRADIENT_ROUNDS:
            expected = np.bincount(cells[:, 1:].ravel(), terms[:, 1:].ravel(), len(counts))
            weights += (step(counts, expected) if i else np.log((counts + PRIOR) / (expected + PRIOR))).astype(np.float32)
    return np.log(odds / sums), weights


class Model(NamedTuple):
    """Natural logs: of each class over its word terms (row, skip, class), of the pair weights (cells), and of the words' shares (skip, word)."""

    classes: np.ndarray
    pairs: np.ndarray
    words: np.ndarray

    def log_odds(self, known: Vocabulary, rows: np.ndarray, skips: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Natural log probability of each word in its context; for unknown words, that of their class."""
        pair = np.where(numbers > 0, self.pairs[pair_cells(known, rows, numbers)], 0)
        return self.classes[rows, skips, known.classes[numbers]] + pair + self.words[skips, numbers]


def train(events: DataFrame, known: Vocabulary, vocabulary) -> Model:
    """Fit the model to the events. The driver gets each finished table once; their sizes are bounded."""
    events = stored(events, "events")
    n_words, end = len(known.counts), -(-len(known.widths) // BLOCK_ROWS)

    sizes = np.diff(_part_edges(known))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, total in _summed(batches, lambda block: sizes[block - end]).items():
            yield pa.record_batch({"block": pa.array([block], pa.int32()), "total": pa.array([total.tobytes()], pa.binary())})

    parts = events.where(F.col("block") >= end).repartition(SKIP_PARTS, "block").mapInArrow(add_up, "block int, total binary")
    totals = parts.toArrow().sort_by("block")["total"].to_pylist()
    skip_counts = np.frombuffer(b"".join(totals)).reshape(SKIPS, n_words) if totals else np.zeros((SKIPS, n_words))
    class_shares, word_shares = skip_shares(known, skip_counts)
    shares = events.sparkSession.sparkContext.broadcast((class_shares, word_shares.astype(np.float32)))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(**vocabulary.value)
        rows_of = lambda block: np.arange(block * BLOCK_ROWS, min((block + 1) * BLOCK_ROWS, len(known.widths)))
        size_of = lambda block: known.starts[rows_of(block)[-1] + 1] - known.starts[block * BLOCK_ROWS]
        for block, counts in _summed(batches, size_of).items():
            classes, pairs = fit_rows(known, rows_of(block), counts, *shares.value)
            yield pa.record_batch({"block": pa.array([block], pa.int32()), "classes": pa.array([classes.astype(np.float32).tobytes()], pa.binary()), "pairs": pa.array([pairs.tobytes()], pa.binary())})

    blocks = events.where(F.col("block") < end).repartition(end, "block").mapInArrow(fit, "block int, classes binary, pairs binary")
    fitted = stored(blocks, "weights").toArrow().sort_by("block")
    joined = lambda name: np.frombuffer(b"".join(fitted[name].to_pylist()), np.float32)
    if not len(fitted):  # no training text: every class is as likely
        return Model(np.log(np.broadcast_to(class_shares, (len(known.widths), SKIPS, CLASSES))), np.zeros(known.starts[-1]), np.log(word_shares))
    with np.errstate(divide="ignore"):
        return Model(joined("classes").reshape(-1, SKIPS, CLASSES), joined("pairs"), np.log(word_shares).astype(np.float32))


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` scored by a model of ``training``; both hold doc_id, text and lang, ``docs`` also held_out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability
    by smoothed word counts alone) and score (by the model). A null or empty text is its end alone. Each row, also a repeated
    one, is scored by itself. Without training texts every score is that of unseen words. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    counts = stored(count_words(training), "word-counts")
    n_tokens, n_words = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    known = build_vocabulary(counts)
    vocabulary = spark.sparkContext.broadcast(known._asdict())
    model = spark.sparkContext.broadcast(train(count_events(training, vocabulary), known, vocabulary)._asdict())
    # smoothed totals: over all words, and over those outside the table
    all_total = n_tokens + 0.5 * (n_words + 1)
    rest_total = n_tokens - int(known.counts.sum()) + 0.5 * (n_words - len(known.numbers) + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, fitted = Vocabulary(**vocabulary.value), Model(**model.value)
        smoothed = np.log10(known.counts + 0.5)
        smoothed[0] = 0.0  # added by the join
        row_no = TaskContext.get().partitionId() << 40
        for keys, texts in in_groups(batches):
            numbers, rows, skips, lengths = contexts(known, texts)
            starts = np.cumsum(lengths) - lengths
            odds = fitted.log_odds(known, rows, skips, numbers) / np.log(10) - np.where(numbers > 0, 0, np.log10(rest_total))
            rest = [[w for w in words if w not in known.numbers] for words in texts]
            yield pa.record_batch({
                "row_no": pa.array(range(row_no, row_no + len(keys)), pa.int64()),
                "doc_id": pa.array([k["doc_id"] for k in keys], pa.int64()),
                "held_out": pa.array([k["held_out"] for k in keys], pa.bool_()),
                "n_tokens": pa.array(lengths, pa.int64()),
                "in_table": pa.array(np.add.reduceat((numbers > 0).astype(np.int64), starts), pa.int64()),
                "base": pa.array(np.add.reduceat(smoothed[numbers], starts), pa.float64()),
                "model": pa.array(np.add.reduceat(odds, starts), pa.float64()),
                "rest": pa.array(rest, pa.list_(pa.binary())),
            })
            row_no += len(keys)

    layout = "row_no long, doc_id long, held_out boolean, n_tokens long, in_table long, base double, model double, rest array<binary>"
    scored = stored(docs.select(F.struct("doc_id", "held_out").alias("key"), "text").mapInArrow(score, layout), "scores")
    words = scored.select("row_no", F.explode("rest").alias("word")).join(counts.select("word", "n"), "word", "left")
    looked_up = words.groupBy("row_no").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("more_known"))
    rows = scored.drop("rest").join(looked_up, "row_no", "left")
    more = F.coalesce("more", F.lit(0.0))
    return rows.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("in_table") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(all_total))).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document. A fifth of them, chosen by a checksum of doc_id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", held_out.alias("held_out"))
    return score_documents(docs, docs.where("NOT held_out"))
