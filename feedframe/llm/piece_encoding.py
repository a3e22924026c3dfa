"""Encode texts with a merge-type SentencePiece vocabulary, and decode them again.

Encoding starts from single characters. An agenda holds every pair of neighbouring symbols that together form a piece;
the pair of the best score is merged first, of equal ones the leftmost, until no pair is left. No piece reaches across
the start of white space, so a text is cut there, and each distinct chunk goes through the agenda once per task. Short
chunks of equal length do so side by side, as rows of a table.

In each batch, the new chunks are also encoded and decoded by the sentencepiece library. Should the two ever differ (a
vocabulary with user-defined symbols, say), the library encodes the whole texts instead, and their rows are marked.
"""

from __future__ import annotations

import os
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.tables import documents

#: Chunks that a task remembers (about 200 bytes each), characters of text that it encodes at a time, and chunks that the
#: library checks together.
REMEMBERED_CHUNKS, GROUP_CHARS, CHECKED_CHUNKS = 2**19, 2**20, 50
VOCABULARY = "piece_bpe_32k.model"
#: Up to this length, searching a row for the best pair is faster than keeping a heap.
SHORT_CHUNK = 40

#: Other white space, and the sign that stands for a space in pieces: they stay inside a chunk, as tokens may join them.
_GLUE = "▁\r\x0b\x0c\x1c-\x1f\x85\xa0  -     　"
_BLANK = " \t\n"
#: Stretches that no token reaches across: white space with the text after it.
CHUNK = re.compile(f"[{_BLANK}{_GLUE}]*[^{_BLANK}{_GLUE}]+(?:[{_GLUE}][{_BLANK}{_GLUE}]*[^{_BLANK}{_GLUE}]*)*|[{_BLANK}{_GLUE}]+")


class PieceVocabulary:
    """The pieces of a model file, with spaces in place of the sign that stands for them."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=model)
        ids = range(library.get_piece_size())
        self.end, self.unknown = library.eos_id(), library.unk_id()
        self.text = [library.id_to_piece(i).replace("▁", " ") for i in ids]
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        self.ids = {piece: i for i, piece in enumerate(self.text) if i not in special}
        self.cost = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(self.text[i][3:-1], 16): i for i in ids if library.is_byte(i)}
        # the bytes that each id stands for
        self.bytes = [b"" if library.is_control(i) else piece.encode() for i, piece in enumerate(self.text)]
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        self.bytes[self.unknown] = library.decode([self.unknown]).encode()
        # pairs of ids that merge, in order, and into what; no pair is as large as the last one
        halves = ((self.ids.get(piece[:k]), self.ids.get(piece[k:]), i) for piece, i in self.ids.items() for k in range(1, len(piece)))
        merges = sorted((left * len(ids) + right, i) for left, right, i in halves if left is not None and right is not None)
        self.pairs, self.merged = np.array([*merges, (len(ids) ** 2, len(ids))], np.int64).T.copy()
        # the place of each id in the order of merging; the last one stands for pairs that don't merge
        costs = np.array([self.cost.get(piece, np.inf) for piece in self.text] + [np.inf])
        self.turn = np.unique(costs, return_inverse=True)[1]
        self.id_of_character = np.full(sys.maxunicode + 1, -1, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.id_of_character[ord(piece)] = i
        self.leads_with_space = library.normalize("a") == "▁a"
        self.chunks = CHUNK if not any(re.search(f"[^{_BLANK}{_GLUE}][{_BLANK}]", piece) for piece in self.ids) else re.compile("(?s).+")

    def encode(self, chunk: str) -> list[int]:
        """The ids of a stretch of normalised text."""
        symbols = self._merge(chunk)
        try:
            return list(map(self.ids.__getitem__, symbols))
        except KeyError:  # characters without a piece
            return [i for symbol in symbols for i in self._ids_of(symbol)]

    def encode_all(self, chunks: Iterable[str]) -> dict[str, list[int]]:
        """The ids of each of ``chunks``."""
        found, by_length = {}, defaultdict(list)
        for chunk in chunks:
            by_length[len(chunk)].append(chunk)
        for length, alike in by_length.items():
            if length <= SHORT_CHUNK:
                symbols = self.id_of_character[np.frombuffer("".join(alike).encode("utf-32-le"), "<u4")].reshape(-1, length)
                known = (symbols >= 0).all(axis=1)
                for rows, ids in self._merge_rows(symbols[known].astype(np.int64), np.flatnonzero(known)):
                    found.update(zip(map(alike.__getitem__, rows.tolist()), ids.tolist(), strict=True))
                alike = [alike[i] for i in np.flatnonzero(~known)]
            found.update((chunk, self.encode(chunk)) for chunk in alike)
        return found

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids that pairs of ids merge into; for those that don't, the number of ids."""
        pairs = left * len(self.text) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.merged[at], len(self.text))

    def _merge_rows(self, symbols: np.ndarray, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The numbers and the ids of the rows of ``symbols``, which start as the ids of their characters."""
        none = len(self.text)
        joined = np.full_like(symbols, none)  # what each symbol and the next one merge into
        joined[:, :-1] = self._joined(symbols[:, :-1], symbols[:, 1:])
        while len(symbols):
            at, row = self.turn[joined].argmin(axis=1), np.arange(len(symbols))
            new = joined[row, at]
            if (done := new == none).any():
                yield numbers[done], symbols[done]
                symbols, joined, numbers, at, new = (x[~done] for x in (symbols, joined, numbers, at, new))
                row = np.arange(len(symbols))
            symbols[row, at] = new
            kept = np.ones(symbols.shape, bool)
            kept[row, at + 1] = False
            width = symbols.shape[1] - 1
            symbols, joined = (x[kept].reshape(len(row), width) for x in (symbols, joined))
            joined[row, at] = none
            inner, later = at < width - 1, at > 0
            joined[row[inner], at[inner]] = self._joined(new[inner], symbols[row[inner], at[inner] + 1])
            joined[row[later], at[later] - 1] = self._joined(symbols[row[later], at[later] - 1], new[later])

    def _merge(self, chunk: str) -> list[str]:
        """The pieces of a chunk of any length, and its characters without a piece."""
        cost, symbols, n = self.cost.get, list(chunk), len(chunk)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = [chunk[i : i + 2] for i in range(n - 1)]
        agenda = [(c, i, pair) for i, pair in enumerate(pairs) if (c := cost(pair)) is not None]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not symbols[i] or j == n or len(symbols[i]) + len(symbols[j]) != len(pair):
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair, ""
            after[i] = j = after[j]
            if j < n:
                before[j] = i
                if (c := cost(new := pair + symbols[j])) is not None:
                    heappush(agenda, (c, i, new))
            if (h := before[i]) >= 0 and (c := cost(new := symbols[h] + pair)) is not None:
                heappush(agenda, (c, h, new))
        return list(filter(None, symbols))

    def _ids_of(self, symbol: str) -> list[int]:
        if (known := self.ids.get(symbol)) is not None:
            return [known]
        return [self.byte_ids[b] for b in symbol.encode("utf-8")] if self.byte_ids else [self.unknown]

    def characters(self, ids: list[int]) -> str:
        """The characters that ``ids`` stand for; each byte that isn't part of one becomes U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "surrogateescape")
        return text if text.isascii() else re.sub("[\udc80-\udcff]", "�", text)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding put before it."""
        first = next((self.text[i] for i in ids if self.bytes[i]), "")
        return self.characters(ids)[self.leads_with_space and first.startswith(" ") :]

    def confirms(self, found: dict[str, list[int]]) -> bool:
        """Whether the library gives all these chunks the ids found for them, and the same text back."""
        # chunks between blanks and other characters follow each other as in a text; the rest is checked one by one
        lead = " " if self.leads_with_space else ""
        plain = [chunk for chunk in found if chunk[0] in _BLANK and not chunk[-1].isspace()]
        parts, start = list(batched(plain, CHECKED_CHUNKS)), self.encode(lead + "a")
        texts, own = ["a" + "".join(part) for part in parts], [start + list(chain.from_iterable(map(found.__getitem__, part))) for part in parts]
        others = [chunk.removeprefix(lead) for chunk in found.keys() - set(plain) if chunk != " "]
        own += [self.encode(lead + text) for text in others]
        return self.library.encode(texts + others, num_threads=1) == own and self.library.decode(own) == list(map(self.decode, own))


def in_groups(texts: Iterator[str], most: int = GROUP_CHARS) -> Iterator[list[str]]:
    """``texts`` in lists of about ``most`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size > most:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, ids, decoded and agreed.

    ``ids`` lists the ids in decimal, joined by single spaces and closed by the end id; ``decoded`` is their text;
    ``agreed`` is false where the library's result had to replace the agenda's. A null text counts as empty and has only the end id.
    Null keys, repeated rows and extra columns make no difference; an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceVocabulary(model)
        names = list(map(str, range(len(known.text))))
        spell = lambda ids: " ".join(map(names.__getitem__, ids))
        ids_of: dict[str, str] = {}
        text_of: dict[str, str] = {}  # of chunks that don't come back as they were
        for batch in batches:
            at = 0
            for texts in in_groups(text.as_py() or "" for text in batch.column(1)):
                if len(ids_of) > REMEMBERED_CHUNKS:
                    ids_of.clear()
                    text_of.clear()
                split = [known.chunks.findall(text.replace("▁", " ")) for text in known.library.normalize(texts)]
                new = known.encode_all(set().union(*split).difference(ids_of))
                agreed = known.confirms(new)
                if agreed:
                    ids_of.update((chunk, spell(ids)) for chunk, ids in new.items())
                    if known.characters([i for ids in new.values() for i in ids]) != "".join(new):
                        text_of.update((chunk, text) for chunk, ids in new.items() if (text := known.characters(ids)) != chunk)
                    ids = [" ".join([*map(ids_of.__getitem__, chunks), names[known.end]]) for chunks in split]
                    given = [[text_of.get(chunk, chunk) for chunk in chunks] for chunks in split] if text_of else split
                    decoded = ["".join(chunks)[known.leads_with_space :] for chunks in given]
                else:
                    right = known.library.encode(texts, add_eos=True, num_threads=1)
                    ids, decoded = list(map(spell, right)), known.library.decode(right)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(at, len(texts)),
                    "n_tokens": pa.array([x.count(" ") + 1 for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.string()),
                    "decoded": pa.array(decoded, pa.string()),
                    "agreed": pa.array([agreed] * len(texts), pa.bool_()),
                })
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids string, decoded string, agreed boolean")


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of ids, and digests of the ids and of the text they give back."""
    rows = encode_texts(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    digest = lambda column: F.sha2(F.col(column).cast("binary"), 256)
    return rows.select("doc_id", "n_tokens", digest("ids").alias("ids_sha256"), digest("decoded").alias("decoded_sha256"), "agreed")
