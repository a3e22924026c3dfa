"""Pack tokenised documents into as few training sequences as possible.

Packing is a grouping problem, so a grouping genetic algorithm works on whole sequences: a child takes the
best-filled sequences of one parent, drops those of the other parent that share documents with them, and places
the displaced documents by best fit. Documents are dealt into lots that each hold thousands of them, enough to fill
all but the last sequence of a lot. Several islands evolve each lot in parallel and pass their best packing on.
"""

from __future__ import annotations

import ctypes
import gc
import os
import random
import sys
from bisect import bisect_left, insort
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import filterfalse, pairwise
from threading import Timer
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.tables import LOWER, documents, stored

#: Tokens per training sequence, and the id that ends each document.
SEQUENCE_TOKENS, END_ID = 2048, 0
VOCABULARY = "word_bpe_49k.json"
#: Pieces per lot, islands per lot, rounds between which the best packings migrate.
LOT_PIECES, ISLANDS, ROUNDS = 8192, 2, 2
#: Packings per island and children per round.
POPULATION, CHILDREN = 4, 12
#: Words whose ids a Python worker remembers, for how many idle seconds it does, and texts looked up at once.
REMEMBERED_WORDS, REMEMBERED_SECONDS, GROUP_TEXTS = 400_000, 3, 512
#: Marks that may end a word. The apostrophe is not among them: it starts tokens such as 's.
MARKS = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


class _WordIds(dict):
    """Ids of words as little-endian 32-bit integers.

    This vocabulary never joins words across white space, nor letters and digits with the marks after them.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(vocabulary)
        self.encode, self.merge = tokenizer.encode, tokenizer.model.tokenize
        self.id_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        # normalising and splitting change nothing about a word of a-z, unless this vocabulary is of another kind
        self.plain_letters = [t.id for t in self.merge(LOWER)] == self.encode(LOWER, add_special_tokens=False).ids

    def learn(self, words: list[bytes]) -> None:
        """Make ``words`` known, which are new and in lower case; a word with marks at its end is put together from the two."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        parts, new = {}, set()
        for word in words:
            stem = word.rstrip(MARKS)
            if len(stem) < len(word) and stem[-1:].isalnum() and b"<|" not in word:  # special tokens look like <|this|>
                parts[word] = stem, word[len(stem) :]
                new.update(parts[word])
            else:
                new.add(word)
        rest = []
        for word in filterfalse(self.__contains__, new):
            if self.plain_letters and word.isalpha():  # of bytes, just a-z
                self[word] = b"".join([self.id_bytes[t.id] for t in self.merge(word.decode())])
            else:
                rest.append(word)
        self._encode(rest)
        self.update((word, self[stem] + self[marks]) for word, (stem, marks) in parts.items())

    def _encode(self, new: list[bytes]) -> None:
        """Encode words as one text, and cut its ids at the words' starts."""
        if not new:
            return
        texts = [w.decode("utf-8", "replace") for w in new]
        found = self.encode(" ".join(texts), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        cuts = (4 * np.searchsorted(np.fromiter((s for s, _ in found.offsets), np.int64, len(found)), starts)).tolist()
        self.update(zip(new, (ids[i:j] for i, j in pairwise(cuts)), strict=True))

    def encode_texts(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text. Its words are numbered first, so each distinct one is looked up once."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.get, distinct))
        if unknown := [i for i, ids in enumerate(found) if ids is None]:
            self.learn([distinct[i] for i in unknown])
            for i in unknown:
                found[i] = self[distinct[i]]
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        number = words.indices.to_numpy()
        ends = np.cumsum(sizes[number])
        # each word's ids lie where its distinct word's do, shifted
        shift = np.cumsum(sizes)[number] - ends
        ids = ids[np.repeat(shift, sizes[number]) + np.arange(ends[-1] if len(ends) else 0)].tobytes()
        cuts = (4 * np.r_[0, ends][split.offsets.to_numpy()]).tolist()
        return [ids[i:j] for i, j in pairwise(cuts)]


def _forget(kept: dict, vocabulary: str) -> None:
    """Drop the remembered ids, and hand the memory back that the allocators would keep for this process."""
    kept.pop(vocabulary, None)
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


@contextmanager
def _word_ids(vocabulary: str) -> Iterator[_WordIds]:
    """This worker's word ids, for the length of a task.

    Spark reuses a Python worker for many tasks, so a module of its own keeps the ids for the next one. If none comes
    soon, they are dropped: the worker may then serve other jobs, which need the memory.
    """
    kept = vars(sys.modules.setdefault("feedframe_word_ids", ModuleType("feedframe_word_ids")))
    if timer := kept.pop("timer", None):
        timer.cancel()
    known = kept.pop(vocabulary, None) or _WordIds(vocabulary)
    try:
        yield known
    finally:
        kept[vocabulary] = known
        kept["timer"] = timer = Timer(REMEMBERED_SECONDS, _forget, (kept, vocabulary))
        timer.daemon = True
        timer.start()


def tokenize(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of each document: doc_id, piece (from 0), start and ``ids`` (binary, little-endian 32-bit).

    ``vocabulary`` is a tokenizer file whose words end at white space and that ignores case. Each document ends with
    ``end_id``; only documents above ``capacity`` are cut. A null text is empty and gives just the end.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _word_ids(vocabulary) as known:
            for texts in batches:
                pieces = []
                for at in range(0, len(texts), GROUP_TEXTS):
                    for found in known.encode_texts(texts[at : at + GROUP_TEXTS]):
                        ids = found + end
                        pieces.append([ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)])
                yield pa.array(pieces, pa.list_(pa.binary()))

    cut.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    rows = docs.select("doc_id", F.posexplode(F.arrow_udf(cut, "array<binary>")("text")).alias("piece", "ids"))
    return rows.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"), "ids")


Packing = list[list[int]]


def best_fit(lengths: list[int], items: list[int], capacity: int, packing: Packing) -> Packing:
    """``packing`` with ``items`` added, longest first, each where it leaves the least room."""
    rooms = sorted((capacity - sum(lengths[i] for i in group), k) for k, group in enumerate(packing))
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        at = bisect_left(rooms, (lengths[item], -1))
        if at == len(rooms):
            packing.append([item])
            room, k = capacity, len(packing) - 1
        else:
            room, k = rooms.pop(at)
            packing[k].append(item)
        if room > lengths[item]:
            insort(rooms, (room - lengths[item], k))
    return packing


def fitness(lengths: list[int], packing: Packing, capacity: int) -> tuple[int, float]:
    """Fewer sequences first; among equals the more uneven filling, which leaves room that can be used."""
    return -len(packing), sum((sum(lengths[i] for i in group) / capacity) ** 2 for group in packing)


def cross(lengths: list[int], giver: Packing, taker: Packing, capacity: int, chance: random.Random) -> Packing:
    """A child of ``taker`` that holds some of the best-filled sequences of ``giver`` whole."""
    by_fill = sorted(giver, key=lambda group: sum(lengths[i] for i in group), reverse=True)
    injected = [list(group) for group in by_fill[: max(1, len(by_fill) // 2)] if chance.random() < 0.5]
    held = {i for group in injected for i in group}
    untouched = [list(group) for group in taker if held.isdisjoint(group)]
    placed = held | {i for group in untouched for i in group}
    return best_fit(lengths, [i for i in range(len(lengths)) if i not in placed], capacity, injected + untouched)


def evolve(lengths: list[int], elites: list[Packing], capacity: int, seed: int) -> Packing:
    """The best packing found from ``elites`` and new packings; ends early once no packing could be better."""
    chance = random.Random(seed)
    fewest = -(-sum(lengths) // capacity)
    score = lambda packing: fitness(lengths, packing, capacity)
    people = elites or [best_fit(lengths, list(range(len(lengths))), capacity, [])]
    best = max(people, key=score)
    if len(best) <= fewest:
        return best
    while len(people) < POPULATION:  # random halves packed first make different parents
        half = [i for i in range(len(lengths)) if chance.random() < 0.5]
        rest = set(range(len(lengths))).difference(half)
        people.append(best_fit(lengths, list(rest), capacity, best_fit(lengths, half, capacity, [])))
    for _ in range(CHILDREN):
        giver, taker = chance.sample(people, 2)
        people.append(cross(lengths, giver, taker, capacity, chance))
        people.remove(min(people, key=score))
        best = max(people, key=score)
        if len(best) <= fewest:
            break
    return best


def _evolve_island(capacity: int):
    def step(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lot, island = (int(k) for k in key)
        rows = rows.sort_values(["origin", "row_no"])
        origins = rows["origin"].unique()
        items = rows[rows["origin"] == origins[0]]
        lengths, elites = items["length"].tolist(), []
        for origin in origins if origins[0] >= 0 else []:
            groups: dict[int, list[int]] = {}
            for i, group in enumerate(rows.loc[rows["origin"] == origin, "sequence"].tolist()):
                groups.setdefault(group, []).append(i)
            elites.append(list(groups.values()))
        sequence, offset = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
        packing = evolve(lengths, elites, capacity, lot * ISLANDS + island)
        for k, group in enumerate(packing):
            at = 0
            for i in group:
                sequence[i], offset[i], at = k, at, at + lengths[i]
        return pd.DataFrame({"lot": lot, "island": island, "origin": island, "row_no": items["row_no"].to_numpy(), "length": items["length"].to_numpy(),
                             "sequence": sequence, "offset": offset, "sequences": len(packing)})

    return step


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset`` added.

    Offsets run from 0 without gaps. A piece that fills a sequence has it alone. Null keys and equal rows are packed
    like any other row. An empty table gives an empty result.
    """
    rows = stored(pieces.withColumn("row_no", F.monotonically_increasing_id()), "pieces")
    partial = rows.where(F.col("length") < capacity)
    lots = -(-partial.count() // LOT_PIECES) or 1
    layout = "lot long, island long, origin long, row_no long, length long, sequence long, offset long, sequences long"
    islands = partial.select(
        F.pmod(F.xxhash64("row_no"), F.lit(lots)).alias("lot"), F.explode(F.array(*(F.lit(i).cast("long") for i in range(ISLANDS)))).alias("island"),
        F.lit(-1).cast("long").alias("origin"), "row_no", F.col("length").cast("long").alias("length"), F.lit(0).cast("long").alias("sequence"),
        F.lit(0).cast("long").alias("offset"), F.lit(0).cast("long").alias("sequences"),
    )
    for _ in range(ROUNDS):
        best = stored(islands.groupBy("lot", "island").applyInPandas(_evolve_island(capacity), layout), "packings")
        islands = best.unionByName(best.withColumn("island", (F.col("island") + 1) % ISLANDS))  # the best packing migrates to the next island
    winners = best.groupBy("lot").agg(F.min(F.struct("sequences", "island")).alias("winner")).select("lot", F.col("winner.island").alias("island"))
    packed = best.join(winners, ["lot", "island"]).select("row_no", (F.shiftleft("lot", 32) + F.col("sequence")).alias("sequence_id"), "offset")
    alone = rows.where(F.col("length") == capacity).withColumns({"sequence_id": -1 - F.col("row_no"), "offset": F.lit(0).cast("long")})
    return rows.join(packed, "row_no").unionByName(alone).drop("row_no")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32 (of its ids), sequence_id and offset."""
    pieces = tokenize(docs, vocabulary, capacity)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pack(pieces.select("doc_id", "piece", "start", length, F.crc32("ids").alias("ids_crc32")), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
