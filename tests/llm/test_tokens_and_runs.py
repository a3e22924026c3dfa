"""Periodic runs, piece encoding and token alignment against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedframe.llm import periodic_runs, piece_encoding, token_alignment
from feedframe.llm.tables import WORD

FOLDER = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, ids string, runs int, text_key string, copies int"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def _texts() -> list[str | None]:
    """Mixed scripts and white space, periodic stretches, copies, nulls, empty and long texts."""
    chance = random.Random(5)
    parts = [*"ab  \n\t\r'.,é日ﬁ\xa0\x0b\x1c　\x00xX19<>/²", "the ", " of", "ing", "<|endoftext|>", "</s>", "<0x0A>", "   ", "👍🏽", "́", "hello "]
    texts = [None, "", " ", "▁ a▁", "word " * 3000, "x" * 5000, "the cat\n" * 9, " ".join(map(str, range(4000)))]
    texts += ["".join(chance.choices(parts, k=chance.randint(1, 60))) for _ in range(150)]
    for _ in range(60):
        words = chance.choices("abcde", k=chance.randint(20, 90))
        start, period = chance.randrange(10), chance.randint(1, 12)
        for i in range(start + period, min(len(words), start + chance.randint(20, 60))):
            words[i] = words[i - period]
        texts.append(chance.choice([" ", "\n", " \t"]).join(words))
    return texts + texts[:3] + texts[20:24] * 5


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Each row has columns named like the operators' own; one has no doc_id, and some are repeated."""
    rows = [(None if i == 30 else i, text, "x", None, None, i) for i, text in enumerate(_texts())]
    return rows + rows[28:33]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= 2 * period:
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= max(24, 3 * p))


def _run_row(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(WORD, text or "")
    runs = _runs(words)
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
    kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
    milli = 1000 * best[1] // best[2] if runs else None
    return (doc_id, len(runs), *best, milli, sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), sha(" ".join(kept)))


def _equal(found, wanted) -> None:
    assert Counter(map(tuple, found)) == Counter(wanted)


def test_periodic_runs_equal_brute_force(docs, rows):
    short = [r for r in rows if r[1] is None or len(r[1]) < 10_000]
    wanted = [_run_row(r[0], r[1]) for r in short]
    assert sum(r[1] for r in wanted) > 30
    found = periodic_runs.run_report(docs.where("text IS NULL OR length(text) < 10000"))
    _equal(found.collect(), wanted)


def test_long_periodic_texts():
    assert periodic_runs.find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    assert periodic_runs.find_runs(np.arange(90_001) % 30_000) == [(0, 90_001, 30_000)]
    assert periodic_runs.find_runs(np.arange(90_000)) == []


def test_runs_with_two_periods():
    chance = random.Random(8)
    for _ in range(300):
        words = [chance.randrange(2) for _ in range(chance.randint(0, 40))]
        wanted = [(s, n, p) for s, n, p in _runs_of_at_least(words, 4, 2)]
        assert periodic_runs.find_runs(np.array(words, np.int64), 4, 2) == wanted


def _runs_of_at_least(words: list[int], fewest: int, periods: int) -> list[tuple[int, int, int]]:
    found = {}
    for start in range(len(words)):
        for end in range(start + fewest, len(words) + 1):
            period = next(p for p in range(1, end - start + 1) if all(words[i] == words[i + p] for i in range(start, end - p)))
            wider = (start > 0 and words[start - 1] == words[start - 1 + period]) or (end < len(words) and words[end] == words[end - period])
            if end - start >= periods * period and not wider:
                found[start, end] = period
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_piece_encoding_equals_the_library(docs, rows):
    library = SentencePieceProcessor(model_file=f"{FOLDER}/{piece_encoding.VOCABULARY}")
    found = piece_encoding.encode_texts(docs, f"{FOLDER}/{piece_encoding.VOCABULARY}").collect()
    ids = {r[1]: library.encode(r[1] or "", add_eos=True) for r in rows}
    _equal(found, [(r[0], len(ids[r[1]]), " ".join(map(str, ids[r[1]])), library.decode(ids[r[1]]), True) for r in rows])


def test_chunks_merged_side_by_side_equal_chunks_merged_alone():
    known = piece_encoding.PieceVocabulary(f"{FOLDER}/{piece_encoding.VOCABULARY}")
    chance = random.Random(6)
    chunks = {"".join(chance.choices(" etaoinshrdlu.é日👍", k=chance.randint(1, 50))) for _ in range(3000)}
    assert known.encode_all(chunks) == {chunk: known.encode(chunk) for chunk in chunks}
    assert known.encode_all([]) == {}


def test_any_ids_decode_as_in_the_library():
    known = piece_encoding.PieceVocabulary(f"{FOLDER}/{piece_encoding.VOCABULARY}")
    chance = random.Random(4)
    for _ in range(2000):
        ids = [chance.randrange(300 if chance.random() < 0.5 else len(known.text)) for _ in range(chance.randint(0, 8))]
        assert known.decode(ids) == known.library.decode(ids)


def _aligned(rows: list[tuple]) -> list[tuple]:
    """Alignment by comparing the byte ranges of all token pairs, with another library for the byte-level side."""
    a_side = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=f"{FOLDER}/{token_alignment.PIECES}")
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]  # the bytes that this vocabulary writes as themselves
    others = [b for b in range(256) if b not in letters]
    byte_of = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(others)}
    a_bytes = lambda i: bytes(byte_of[c] for c in a_side.id_to_token(i))
    b_bytes = lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()

    def ranges(ids: list[int], to_bytes) -> list[tuple[int, int, int]]:
        out, at = [], 0
        for i in ids:
            out.append((i, at, at := at + len(to_bytes(i))))
        return out

    each, totals = [], Counter()
    for _, text, *_ in rows:
        whole = f" {text}".encode()
        a, b = (a_side.encode(f" {text}", add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        if b"".join(map(a_bytes, a)) != whole or b"".join(map(b_bytes, b)) != whole:
            each.append(([], [], []))
            continue
        a, b = ranges(a, a_bytes), ranges(b, b_bytes)
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        totals.update(links)
        each.append((a, b, links))
    most = defaultdict(int)
    for (_, y), n in totals.items():
        most[y] = max(most[y], n)
    out = []
    for (doc_id, *_), (a, b, links) in zip(rows, each, strict=True):
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            inside = lambda side: ",".join(str(i) for i, s, e in side if start <= s and e <= end)
            groups.append(f"{inside(a)}|{inside(b)}")
            start = end
        out.append((doc_id, len(a), len(b), len(groups), len(links), sum(totals[x] == most[x[1]] for x in links), sum(totals[x] for x in links), sha(";".join(groups)) if groups else ""))
    return out


@pytest.mark.parametrize("known_pairs", [0, 40, token_alignment.KNOWN_PAIRS])
def test_token_alignment_equals_brute_force(spark, docs, rows, scratch, known_pairs):
    short = [r for r in rows if r[1] is None or len(r[1]) < 2000]
    docs.where("text IS NULL OR length(text) < 2000").write.parquet(f"{scratch}/documents.parquet")
    _equal(token_alignment.alignment_report(spark, scratch, known_pairs).collect(), _aligned(short))


def test_an_empty_table_gives_empty_results(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    empty.write.parquet(f"{scratch}/documents.parquet")
    assert periodic_runs.run_report(empty).collect() == []
    assert piece_encoding.encode_texts(empty, f"{FOLDER}/{piece_encoding.VOCABULARY}").collect() == []
    assert token_alignment.alignment_report(spark, scratch).collect() == []


def test_the_library_decides_where_the_agenda_differs(docs, rows, monkeypatch):
    model = f"{FOLDER}/{piece_encoding.VOCABULARY}"
    wanted = piece_encoding.encode_texts(docs, model).drop("agreed").collect()
    monkeypatch.setattr(piece_encoding.PieceVocabulary, "confirms", lambda self, found: False)
    found = piece_encoding.encode_texts(docs, model)
    assert found.select("agreed").distinct().collect() == [(False,)]
    _equal(found.drop("agreed").collect(), map(tuple, wanted))
