"""Align the tokens of two tokenizers over a corpus, and measure how well each document fits the corpus-wide pairs.

The two tokenizers cut the same bytes at different places. Where both cut, a group ends; every pair of tokens whose
bytes overlap is a link. Many documents are exact copies, so the texts are shuffled by their full content first: each
distinct text is tokenised and aligned once, and its links count as often as the text occurs. The counts of all pairs
then flow back into measures of each text, which are joined to the documents that hold it.

The most frequent pairs, a table of bounded size, are looked up inside the tasks; all others by a join.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.piece_encoding import in_groups
from feedframe.llm.tables import documents, look_up, stored

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs that every task knows by themselves (16 bytes each); links that a task counts before it sends their sums on.
KNOWN_PAIRS, COUNTED_LINKS = 2**19, 2**22
#: A text that holds more than this share of all documents is joined by a broadcast, so there are at most so many.
COMMON_SHARE = 1 / 1000


class Tokenizers:
    """A byte-level vocabulary (A) and a piece vocabulary (B), with the number of bytes that each id stands for."""

    def __init__(self, ranks: str, pieces: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(ranks, "rb") as lines:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
        self.b = SentencePieceProcessor(model_file=pieces)
        self.a_bytes = np.zeros(self.a.n_vocab, np.int64)
        for token, i in known.items():
            self.a_bytes[i] = len(token)
        piece_bytes = lambda i: 1 if self.b.is_byte(i) else len(self.b.id_to_piece(i).replace("▁", " ").encode())
        self.b_bytes = np.array([piece_bytes(i) for i in range(self.b.get_piece_size())], np.int64)
        # each id as it is listed: inside its side of a group, and at that side's end
        ids = range(len(self.a_bytes)), range(len(self.b_bytes))
        self.names = [f"{i}{mark}" for side, end in zip(ids, "|;", strict=True) for i in side for mark in ("," + end)]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of both sides; none for a text that either side doesn't give back byte for byte."""
        a = [self.a.encode_to_numpy(" " + text) for text in texts]
        b = self.b.encode(texts, num_threads=1)
        back = self.b.decode(b)
        none = np.zeros(0, np.int64)
        same = [bool(text) and text == again and int(self.a_bytes[x].sum()) == len(text.encode()) + 1 for text, again, x in zip(texts, back, a, strict=True)]
        return [x if ok else none for x, ok in zip(a, same, strict=True)], [np.array(x, np.int64) if ok else none for x, ok in zip(b, same, strict=True)]

    def align(self, texts: list[str]) -> dict[str, list]:
        """Per text: the numbers of tokens, groups and links, the groups as text, and its distinct links with their counts."""
        each_a, each_b = self.encode(texts)
        sizes_a, sizes_b = np.array([len(x) for x in each_a]), np.array([len(x) for x in each_b])
        a, b = np.concatenate(each_a).astype(np.int64), np.concatenate(each_b)
        ends_a, ends_b = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        n_bytes = int(ends_a[-1]) if len(a) else 0
        cut_a, cut_b = np.zeros(n_bytes + 1, bool), np.zeros(n_bytes + 1, bool)
        cut_a[ends_a], cut_b[ends_b] = True, True
        text_ends = np.r_[0, ends_a][np.cumsum(sizes_a)]
        per_text = lambda places: np.diff(np.searchsorted(places, text_ends, side="right"), prepend=0)

        # between two neighbouring cuts of either side lies the overlap of just one A and one B token
        cuts = np.flatnonzero(cut_a | cut_b)
        of_a, of_b = cut_a[cuts], cut_b[cuts]
        links = a[np.cumsum(of_a) - of_a] * len(self.b_bytes) + b[np.cumsum(of_b) - of_b]
        n_links = per_text(cuts)
        owner = np.repeat(np.arange(len(texts)), n_links)
        space = len(self.a_bytes) * len(self.b_bytes)
        distinct, counts = np.unique(owner * space + links, return_counts=True)
        edges = np.searchsorted(distinct, np.arange(len(texts) + 1) * space)
        distinct = (distinct % space // len(self.b_bytes) << 32) + distinct % space % len(self.b_bytes)

        # list each group's A tokens, then its B tokens
        shared = np.flatnonzero(cut_a & cut_b)
        until_a, until_b = np.searchsorted(ends_a, shared, side="right"), np.r_[0, np.searchsorted(ends_b, shared, side="right")]
        last_a, last_b = cut_b[ends_a], cut_a[ends_b]
        codes = np.zeros(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + until_b[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        codes[np.arange(len(b)) + until_a[np.cumsum(last_b) - last_b]] = 2 * len(self.a_bytes) + 2 * b + last_b
        names = list(map(self.names.__getitem__, codes.tolist()))
        stops = np.r_[0, np.cumsum(sizes_a + sizes_b)].tolist()
        return {
            "n_a": sizes_a, "n_b": sizes_b, "n_groups": per_text(shared), "n_links": n_links,
            "groups": ["".join(names[i:j])[:-1] for i, j in zip(stops, stops[1:], strict=False)],
            "links": [distinct[i:j].astype("<i8").tobytes() for i, j in zip(edges, edges[1:], strict=False)],
            "counts": [counts[i:j].astype("<i8").tobytes() for i, j in zip(edges, edges[1:], strict=False)],
        }


_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def align_texts(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """Per distinct text of ``docs`` that isn't empty: text_key, copies, n_a, n_b, n_groups, n_links, groups, links, counts.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. ``links`` holds the text's distinct links and ``counts`` how often
    each occurs, as 64-bit integers; a link is its A id times 2**32 plus its B id. A text that either vocabulary doesn't
    give back byte for byte has no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Tokenizers(ranks, pieces)
        for batch in batches:
            at = 0
            for texts in in_groups(text.as_py() for text in batch.column("text")):
                keys = {name: batch.column(name).slice(at, len(texts)) for name in ("text_key", "copies")}
                yield pa.RecordBatch.from_pydict(keys | {name: pa.array(values) for name, values in known.align(texts).items()})
                at += len(texts)

    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    layout = f"text_key string, copies long, {', '.join(f'{c} long' for c in _MEASURES)}, groups string, links binary, counts binary"
    return texts.select(_text_key(), "copies", "text").mapInArrow(align, layout)


def _text_key():
    return F.sha2(F.col("text").cast("binary"), 256).alias("text_key")


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8")


def count_links(aligned: DataFrame) -> DataFrame:
    """(link, n, best): how often each link occurs in the corpus, and whether no link of its B id occurs more often."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            sizes = np.array([len(x.as_py()) // 8 for x in batch.column("links")], np.int64)
            n = _numbers(batch.column("counts")) * np.repeat(batch.column("copies").to_numpy(), sizes)
            links, where = np.unique(np.r_[links, _numbers(batch.column("links"))], return_inverse=True)
            added = np.zeros(len(links), np.int64)
            np.add.at(added, where, np.r_[sums, n])
            sums = added
            if len(links) > COUNTED_LINKS:
                yield pa.RecordBatch.from_pydict({"link": links, "n": sums})
                links, sums = links[:0], sums[:0]
        yield pa.RecordBatch.from_pydict({"link": links, "n": sums})

    parts = aligned.select("copies", "links", "counts").mapInArrow(add_up, "link long, n long")
    counted = stored(parts.groupBy("link").agg(F.sum("n").alias("n")), "link-counts")
    of_b = lambda name: F.col("link").bitwiseAND(2**32 - 1).alias(name)
    most = counted.groupBy(of_b("b")).agg(F.max("n").alias("most"))  # at most a row per id of the vocabulary
    return counted.join(F.broadcast(most), of_b("id") == F.col("b")).select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def measure_fit(aligned: DataFrame, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """Per text of ``aligned``: text_key, n_best (links that are the best of their B id) and count_sum (over its links)."""
    links = stored(count_links(aligned), "links")
    top = links.orderBy(F.desc("n"), "link").limit(known_pairs).toArrow().sort_by("link")
    shared = aligned.sparkSession.sparkContext.broadcast([top[c].to_numpy() for c in ("link", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            links, counts = _numbers(batch.column("links")), _numbers(batch.column("counts"))
            ends = np.cumsum([0, *(len(x.as_py()) // 8 for x in batch.column("links"))])
            place = np.minimum(np.searchsorted(known, links), max(0, len(known) - 1))
            found = known[place] == links if len(known) else np.zeros(len(links), bool)
            per_text = lambda values: np.diff(np.r_[0, np.cumsum(values)][ends])
            value = lambda of: np.where(found, of[place], 0) if len(known) else np.zeros(len(links), np.int64)
            rest, rest_ends = np.flatnonzero(~found), np.r_[0, np.cumsum(~found)][ends].astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(links[rest]), pa.array(counts[rest])], ["link", "times"])
            yield pa.RecordBatch.from_pydict({
                "text_key": batch.column("text_key"), "n_best": per_text(counts * value(best)), "count_sum": per_text(counts * value(n)),
                "rest": pa.ListArray.from_arrays(pa.array(rest_ends), pairs),
            })

    layout = "text_key string, n_best long, count_sum long, rest array<struct<link:long,times:long>>"
    fit = stored(aligned.select("text_key", "links", "counts").mapInArrow(look_up, layout), "fit")
    rare = fit.select("text_key", F.inline("rest")).join(links, "link")
    rare = rare.select("text_key", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    both = fit.drop("rest").unionByName(rare)
    return both.groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignment_report(spark: SparkSession, data_dir: str, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """Per document: tokens, groups and links of its text, how well they fit the corpus, and a digest of the groups.

    Null and empty texts, and texts that a tokenizer doesn't give back byte for byte, have zeros and an empty digest.
    Equal texts get equal measures; null keys and repeated rows stay; an empty table gives an empty result.
    """
    folder = os.environ["TOKENIZER_DIR"]
    docs = documents(spark, data_dir)
    aligned = align_texts(docs, os.path.join(folder, RANKS), os.path.join(folder, PIECES))
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-texts")
    texts = stored(aligned.drop("links", "counts").join(measure_fit(aligned, known_pairs), "text_key"), "text-measures")
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in (*_MEASURES, "n_best", "count_sum")]
    rows = docs.select("doc_id", F.when(F.col("text") != "", _text_key()).alias("text_key"))
    common = F.col("copies") > (texts.agg(F.sum("copies")).first()[0] or 0) * COMMON_SHARE
    return look_up(rows, texts, "text_key", common).select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
