"""The corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedframe.llm import fingerprints, language_model, line_dedup, packing, quality_rules
from feedframe.llm import repeated_passages, sharding, simhash, source_mix, web_archives
from feedframe.llm.components import component_roots
from feedframe.llm.tables import WORD

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, hash string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY)


def _texts() -> list[str | None]:
    """Texts with repeats of every kind: copies, shared lines and passages, nulls, empty and long ones."""
    chance = random.Random(3)
    words = ["".join(chance.choices("abcdeé", k=chance.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(chance.choices(words, k=n))
    shared, passage = prose(12), prose(60)
    texts: list[str | None] = [None, "", " \n\t", "x", "one two", "a" * 400, prose(9000)]
    for i in range(60):
        lines = [prose(chance.randint(5, 40)) for _ in range(chance.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(1, f"  {shared.upper() if i % 2 else shared}\t")
        if i % 4 == 0:
            lines.append(prose(3) + " " + passage + " " + prose(3))
        texts.append("\n".join(lines))
    return texts + texts[10:16] + [t + " z" for t in texts[16:20] if t]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Rows with nulls in every column but doc_id, and extra columns named like the operators' own."""
    texts = _texts()
    return [(i * 7 % 997, t, None if i % 9 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None if t is None else len(t), "1", None, "h") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark, rows):
    """The same with null doc_ids and repeated rows."""
    return spark.createDataFrame(rows + rows[:5] + [(None, *r[1:]) for r in rows[8:11]], SCHEMA)


def test_repeated_passages_equal_brute_force(docs, rows, odd):
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                gone[i : i + 100] = True
            seen.add(window)
        want[doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone])
    crowded = repeated_passages.remove_repeats(docs, sample=1, crowd=1).collect()
    got = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want == {r.doc_id: bytes(r.kept) for r in crowded}
    assert sum(s["last"] - s["first"] for r in got for s in r.removed) == sum(len((r[1] or "").encode()) for r in rows) - sum(map(len, want.values()))
    assert repeated_passages.remove_repeats(odd).count() == odd.count()


def test_repeated_rows_keep_what_occurs_nowhere_earlier(spark):
    chance = random.Random(7)
    prose = lambda n: "".join(chance.choices("abcdefgh ", k=n))
    passage, parts = prose(300), [f"{i}{prose(150)}{i}" for i in range(6)]  # digits end the shared bytes at the passage
    first, second, last = (parts[i] + passage + parts[i + 1] for i in (0, 2, 4))
    table = spark.createDataFrame([(1, first)] * 3 + [(2, second)] * 2 + [(None, last)] * 2, "doc_id long, text string").repartition(3)
    got = Counter((r.doc_id, bytes(r.kept).decode()) for r in repeated_passages.remove_repeats(table).collect())
    assert got == {(1, first): 3, (2, parts[2] + parts[3]): 2, (None, parts[4] + parts[5]): 2}


def test_edges_of_a_common_passage_do_not_meet_in_one_group(spark):
    chance = random.Random(8)
    prose = lambda n: "".join(chance.choices("abcdefgh ", k=n))
    passage = prose(300)
    table = spark.createDataFrame([(i, i, (prose(150) + passage + prose(150)).encode()) for i in range(200)], "doc_id long, tie long, bytes binary")
    largest = lambda crowd: repeated_passages.find_stretches(table, 1, crowd).groupBy("anchor").count().agg(F.max("count")).first()[0]
    assert largest(1000) > 100 and largest(20) <= 20 + table.rdd.getNumPartitions()


def test_equal_hashes_of_different_bytes_are_no_repeat():
    """The colliding hashes are made up for the test."""
    same, zero = [5, 5, 5], [0, 0, 0]
    columns = {"anchor": same, "content": same, "digest": [1, 1, 2], "doc_id": [1, 2, 3], "tie": zero, "place": zero}
    batch = pa.record_batch({k: pa.array(v, pa.int64()) for k, v in columns.items()} | {"state": pa.array(zero, pa.int8())})
    (settled,) = repeated_passages._settle_equal(iter([batch]))
    assert dict(zip(settled["doc_id"].to_pylist(), settled["state"].to_pylist(), strict=True)) == {1: 0, 2: 1, 3: 0}


def test_suffixes_are_sorted_within_groups():
    chance = random.Random(1)
    texts = ["".join(chance.choices("ab", k=chance.randint(0, 30))).encode() for _ in range(200)]
    groups = np.sort(np.array([chance.randint(0, 9) for _ in texts]))
    lengths = np.array([len(t) for t in texts])
    order, shared = repeated_passages.suffix_sort(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths, groups)
    assert [(groups[i], texts[i]) for i in order] == sorted(zip(groups, texts, strict=True))
    for k in range(1, len(order)):
        same = groups[order[k]] == groups[order[k - 1]]
        assert shared[k] == (len(os.path.commonprefix([texts[order[k - 1]], texts[order[k]]])) if same else -1)


def test_shared_lines_equal_brute_force(docs, rows, odd):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(lower)
    holders: dict[str, set[int]] = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    stays = lambda line, doc_id: len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == doc_id
    want = {r[0]: "\n".join(x for x in (r[1] or "").split("\n") if stays(x, r[0])) for r in rows}
    for batches, fan_out in ((4, 2), (1, 2)):
        got = line_dedup.drop_shared_lines(docs, batches=batches, fan_out=fan_out).select("row.doc_id", "kept", "n_dropped").collect()
        assert {r.doc_id: r.kept for r in got} == want and sum(r.n_dropped for r in got) > 10
    assert line_dedup.drop_shared_lines(odd).count() == odd.count()


def test_the_first_sighting_keeps_a_line(spark, monkeypatch):
    line = "a line that five documents share, made up for the test"
    table = spark.createDataFrame([(i, f"{i}\n{line}") for i in range(12)], "doc_id long, text string")
    holders = lambda: [r.row.doc_id for r in line_dedup.drop_shared_lines(table).where("n_dropped = 0").collect()]
    assert holders() == [11]
    join = type(table).join
    monkeypatch.setattr(type(table), "join", lambda a, b, on=None, how=None: a if how == "left_anti" else join(a, b, on, how))
    assert holders() != [11]


def test_rows_of_one_doc_id_lose_their_own_lines(spark):
    line = "a line that many documents share, made up for the test"
    table = spark.createDataFrame([(i, line) for i in range(9)] + [(0, f"x\n{line}\ny\n{line}"), (0, "x\ny\nz")], "doc_id long, text string")
    got = Counter((r.row.doc_id, r.kept, r.n_dropped) for r in line_dedup.drop_shared_lines(table).collect())
    assert got == {(0, "x\ny", 2): 1, (0, "x\ny\nz", 0): 1, (8, line, 0): 1, **{(i, "", 1): 1 for i in range(8)}}


def test_near_duplicates_equal_brute_force(docs, rows, odd):
    prints = {r[0]: simhash.fingerprint(r[1]) % 2**64 for r in rows}
    parent = {i: i for i in prints}

    def find(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 12 and find(i) != find(j):
                parent[max(find(i), find(j))] = min(find(i), find(j))
    slim = simhash.with_fingerprint(docs).select("doc_id", "fp")
    links = simhash.close_links(slim.select("fp").distinct(), radius=12, blocks=14)
    roots = {r.node: r.root for r in component_roots(links).collect()}
    named = {i: roots.get(p - 2**64 if p >= 2**63 else p, p) for i, p in prints.items()}
    groups = lambda of: {frozenset(j for j in of if of[j] == of[i]) for i in of}
    assert groups({i: named[i] % 2**64 for i in prints}) == groups({i: find(i) for i in parent})
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == simhash.with_component(simhash.with_fingerprint(odd)).select("root").distinct().count()


def test_chains_become_one_component(spark):
    links = spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in component_roots(links).collect()} == {0}


def test_mix_meets_targets_and_orders_documents(docs, odd):
    for table in (docs, odd):
        plan = source_mix.mix_sources(table).toPandas()
        assert len(plan) == table.count() and (plan["taken"] <= 2 * plan["size"]).all()
        by = plan.fillna({"source": "-"}).groupby("source").agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"), most=("size", "max"))
        assert by["target"].sum() == pytest.approx(1.5 * by["size"].sum())
        assert (abs(by["taken"] - by["target"]) <= by["most"] / 2 + 1).all() and (by["target"] <= 2 * by["size"] + 1e-6).all()
        assert all(0 <= p <= 1 for ps in plan["positions"] for p in ps)
    ordered = source_mix.training_order(docs)
    assert ordered.columns == docs.columns and ordered.count() == source_mix.mix_sources(docs).agg(F.sum("copies")).first()[0]


def test_shards_fit_and_only_full_ones_split(docs, odd):
    for table in (docs, odd):
        placed = sharding.assign_shards(table, max_bytes=3000).toPandas()
        assert len(placed) == table.count()
        shards = placed.groupby("shard").agg(n_bytes=("n_bytes", "sum"), rows=("n_bytes", "size"), said=("shard_bytes", "max"))
        assert (shards["n_bytes"] == shards["said"]).all()
        assert (shards[shards["n_bytes"] > 3000]["rows"] <= 2).all()
        for shard in shards.index[shards.index != ""]:  # its parent would not have fitted
            assert shards[shards.index.str.startswith(shard[:-1])]["n_bytes"].sum() > 3000


def test_fingerprints_measure_containment(docs, rows, odd):
    ordered = sorted(((r[0], r[1] or "") for r in rows), reverse=True)
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        third = len(text) // 3
        changed = text[: len(text) - third] + following[:third]
        assert got[doc_id].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert got[doc_id].near_next == fingerprints.containment(fingerprints.fingerprint(text), fingerprints.fingerprint(following))
        assert len(text) < 2000 or 0.4 < got[doc_id].near_edited <= 1
    assert fingerprints.compare_with_edits(odd).count() == odd.count()
    text = max((r[1] or "" for r in rows), key=len)
    assert fingerprints.containment(fingerprints.fingerprint(text), fingerprints.fingerprint("moved " + text)) > 0.99


def test_quality_counts_and_bounds(spark, docs, odd):
    text = "a b c x\n\na b c #\na b c #"
    assert quality_rules.count_text(text) == (12, 12, 2, 3, 1, 11)
    assert quality_rules.count_text(None) == (0, 0, 0, 0, 0, 0)
    assert quality_rules.binomial_tail(1, 10, 0.1) == pytest.approx(0.9**10 + 10 * 0.1 * 0.9**9)
    labels = spark.createDataFrame([(r.doc_id, 1) for r in docs.collect()], "doc_id long, quality int")
    for table, known in ((docs, labels), (odd, labels.limit(0))):
        judged = quality_rules.judge(quality_rules.measure(table), known)
        assert judged.count() == table.count() and judged.where("kept AND base_failed").count() == 0


def test_quality_counts_equal_brute_force(docs, rows):
    measured = {r.doc_id: r for r in quality_rules.measure(docs).collect()}
    for doc_id, text, *_ in rows:
        text = text or ""
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        seen, marked = Counter(zip(words, words[1:], words[2:])), set()
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            marked.update({i, i + 1, i + 2} if seen[window] > 1 else ())
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(n - 1 for n in Counter(lines).values()), len(marked))
        got = measured[doc_id]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == want
        assert got.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_cutoffs_reject_bad_and_spare_good(spark):
    # of the small stratum, only good documents are labelled, and they strain more than the others' bad ones
    rows = [(i, "en" if i % 2 else None, False, 0.5 if i % 10 else 2.0) for i in range(4000)]
    few = spark.createDataFrame([(5000 + i, "xx", False, 2.5) for i in range(10)], "doc_id long, stratum string, base_failed boolean, strain double")
    measured = spark.createDataFrame(rows, "doc_id long, stratum string, base_failed boolean, strain double")
    labels = measured.select("doc_id", (F.col("strain") < 1).cast("int").alias("quality")).union(few.selectExpr("doc_id", "1"))
    judged = quality_rules.judge(measured.union(few), labels)
    assert judged.where("stratum IS DISTINCT FROM 'xx' AND kept <> (strain < 1)").count() == 0
    assert judged.where("stratum = 'xx' AND kept").count() == 10


def test_texts_are_counted_once_for_the_rows_kept(spark, docs):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    kept = quality_rules.judge(quality_rules.measure(docs), labels).where("kept").select("row.*")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"ArrowEvalPython \[_count_texts", plan)) == 1


def test_word_ids_equal_the_library():
    chance = random.Random(3)
    parts = ["the ", "The,", " of", "it's ", "don't... ", "É", "日本", "x1 ", "\n\n", "\t", "\x0b", "%%% ", "(word) ", "ing", "🙂", "a-b "]
    texts = [None, "", " ", *("".join(chance.choices(parts, k=chance.randint(1, 40))) for _ in range(300))]
    library = Tokenizer.from_file(VOCABULARY)
    wanted = [np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    known = packing._WordIds(VOCABULARY)
    assert known.encode_texts(pa.array(texts)) == wanted
    assert known.encode_texts(pa.array(texts)[100:]) == wanted[100:]  # now from memory
    assert known.encode_texts(pa.array([], pa.string())) == []


def test_packing_round_trip(docs, rows, odd):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(VOCABULARY).encode
    got = packing.pack_documents(docs, VOCABULARY, capacity=256).collect()
    want = {}
    for doc_id, text, *_ in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start : start + 256]
            want[doc_id, piece] = (start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want
    places: dict[int, list] = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for group in places.values():
        ends = np.cumsum([n for _, n in sorted(group)]).tolist()
        assert [o for o, _ in sorted(group)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(places) <= -(-sum(r.length for r in got) // 256) * 1.05 + 1
    assert packing.pack_documents(odd, VOCABULARY).select("doc_id").count() >= odd.count()


def test_evolution_keeps_every_item():
    chance = random.Random(5)
    lengths = [chance.choice([34, 35, 36, 51, 66]) for _ in range(200)]
    first = packing.best_fit(lengths, list(range(200)), 100, [])
    best = packing.evolve(lengths, [first], 100, 1)
    assert sorted(i for group in best for i in group) == list(range(200))
    assert all(sum(lengths[i] for i in group) <= 100 for group in best) and len(best) <= len(first)


def test_language_model_beats_word_counts(docs, odd, rows):
    split = docs.withColumn("held_out", F.col("doc_id") % 5 == 1)
    scores = language_model.score_documents(split, split.where("NOT held_out")).toPandas()
    counts = Counter(w for r in rows if r[0] % 5 != 1 for w in language_model.words_of(r[1]))
    total = sum(counts.values())
    for doc_id, text, *_ in rows:
        words = language_model.words_of(text)
        row = scores[scores["doc_id"] == doc_id].iloc[0]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert row["base_score"] == pytest.approx(base) and row["n_known"] == sum(w in counts for w in words) and row["train_tokens"] == total
    assert np.isfinite(scores["score"]).all()
    odd = odd.withColumn("held_out", F.lit(True))
    assert language_model.score_documents(odd, odd.limit(0)).count() == odd.count()


def test_word_probabilities_add_up_to_one(spark, docs):
    counts = language_model.count_words(docs)
    known = language_model.build_vocabulary(counts)
    vocabulary = spark.sparkContext.broadcast(known._asdict())
    model = language_model.train(language_model.count_events(docs, vocabulary), known, vocabulary)
    numbers = np.arange(len(known.counts))  # number 0 stands for all other words together
    for row in range(0, len(known.widths), 7):
        for skip in range(language_model.SKIPS):
            odds = model.log_odds(known, np.full_like(numbers, row), np.full_like(numbers, skip), numbers)
            assert np.exp(odds).sum() == pytest.approx(1, abs=1e-3)


def test_language_model_learns_which_word_follows(spark):
    chance = random.Random(9)
    pairs = lambda n: " ".join(f"a{k} b{k}" for k in chance.choices(range(150), k=n))
    rows = [(i, pairs(60), "en", i >= 400) for i in range(500)] + [(1000, "a100 b100", "en", True), (1001, "a100 b101", "en", True)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, held_out boolean")
    means = []
    for n in (20, 100, 400):
        scores = language_model.score_documents(table.repartition(7), table.where(f"doc_id < {n}")).toPandas()
        assert sorted(scores["doc_id"]) == sorted(r[0] for r in rows)  # a shuffled input keeps all its rows
        held = scores[scores["held_out"]].set_index("doc_id")
        means.append(held["score"].sum() / held["n_tokens"].sum())
    assert means == sorted(means) and held.loc[1000, "score"] > held.loc[1001, "score"] + 2


def _arc(version: int, captures: list[tuple[str, str, bytes]]) -> bytes:
    """An ARC file made up for the test."""
    more = " 200 - - 0 f.arc" if version == 2 else ""
    names = b"URL IP-address Archive-date Content-type Archive-length\n"
    records = [("filedesc://f.arc", "20010101000000", b"%d 0 Test\n" % version + names), *captures]
    return b"".join(f"{u} 1.2.3.4 {d} text/html{more} {len(b)}\n".encode() + b + b"\n" for u, d, b in records)


def test_archives_convert_and_read_back(spark, scratch):
    head, big = b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\n", "é\r\n\r\nWARC/1.0\r\n".encode() * 20
    one = _arc(1, [("http://a b/", "20020101000000", head + big), ("dns:a", "20020101000001", b"1.2.3.4")])
    two = _arc(2, [("http://c/", "2001010203", head + big), ("http://d/", "20020101000000", head + b"tiny"), ("http://e/", "20030101000000", head + b"tiny"), ("http://f/", "20030101000000", head)])
    arcs = spark.createDataFrame([("1", bytearray(one)), ("2", bytearray(two))], "path string, content binary")
    web_archives.write_warcs(web_archives.mark_revisits(web_archives.read_arcs(arcs)), f"{scratch}/warcs")
    got = {r.uri: r for r in web_archives.read_warcs(spark, f"{scratch}/warcs").where("uri IS NOT NULL").collect()}
    assert {u: r.record_type for u, r in got.items()} == {"http://a b/": "revisit", "dns:a": "resource", "http://c/": "response", "http://d/": "response", "http://e/": "response", "http://f/": "response"}
    assert got["http://a b/"].refers_to == got["http://c/"].record_id and got["http://c/"].captured_at == "2001-01-02T03:00:00Z"
    assert got["http://a b/"].payload_digest == hashlib.sha256(big).hexdigest() and bytes(got["http://c/"].payload) == big


def test_damaged_archives_lose_only_the_damaged_records(spark):
    good = _arc(1, [("http://a/", "20020101000000", b"one"), ("http://b/", "20020101000000", b"two")])
    damaged = good.replace(b"http://a/ 1.2.3.4 20020101000000 text/html 3", b"http://a/ 1.2.3.4 no date")  # made up for the test
    short = good[:-2]
    arcs = spark.createDataFrame([("1", bytearray(damaged)), ("2", bytearray(short)), ("3", bytearray(b"no archive"))], "path string, content binary")
    got = Counter((r.record_type, r.uri, bytes(r.payload)) for r in web_archives.read_arcs(arcs).collect() if r.record_type != "warcinfo")
    assert got == {
        ("unreadable", None, b"http://a/ 1.2.3.4 no date\none\n"): 1, ("resource", "http://b/", b"two"): 1,
        ("resource", "http://a/", b"one"): 1, ("resource", "http://b/", b"tw"): 1, ("unreadable", None, b"no archive"): 1,
    }


def test_warc_files_with_a_gzip_member_per_record(spark, scratch):
    record = lambda kind, block: f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Date:2020-01-01T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
    os.makedirs(f"{scratch}/standard")
    with open(f"{scratch}/standard/crawl.warc.gz", "wb") as f:
        f.write(b"".join(gzip.compress(record(kind, block)) for kind, block in (("warcinfo", "x: y"), ("response", "HTTP/1.1 200 OK\r\n\r\nbody"), ("metadata", ""))))
    got = [(r.record_type, bytes(r.payload)) for r in web_archives.read_warcs(spark, f"{scratch}/standard").collect()]
    assert got == [("warcinfo", b"x: y"), ("response", b"body"), ("metadata", b"")]


def test_pages_refer_to_the_smallest_page_with_their_payload(spark):
    chance = random.Random(6)
    bodies = [b"", b"tiny", *(chance.randbytes(chance.randint(99, 101)) for _ in range(8))]
    ids = [None, -5, 0, 10**12, 2**63 - 1, *chance.sample(range(10**6), 200)]
    pages = [(i, chance.choice(bodies)) for i in ids]
    head = lambda i: f"HTTP/1.1 200 OK\r\n{web_archives.PAGE_HEADER}: {'' if i is None else i}\r\n\r\n".encode()
    arcs = [(str(k), bytearray(_arc(1 + k % 2, [("http://x/", "2001", head(i) + body) for i, body in pages[k::3]]))) for k in range(3)]
    order = lambda i: (i is None, i)
    first = {body: min((i for i, b in pages if b == body), key=order) for _, body in pages}
    want = Counter()
    for i, body in pages:
        again = len(body) >= 100 and i != first[body]
        want[i, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", first[body] if again else None] += 1
    assert Counter(map(tuple, web_archives.archive_report(spark.createDataFrame(arcs, "path string, content binary")).collect())) == want
    assert web_archives.archive_report(spark.createDataFrame([], "path string, content binary")).collect() == []


def test_empty_tables_give_empty_results(docs, spark):
    none, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    held = none.withColumn("held_out", F.lit(True))
    results = [
        repeated_passages.remove_repeats(none), line_dedup.drop_shared_lines(none), simhash.drop_near_duplicates(none),
        source_mix.training_order(none), sharding.assign_shards(none), fingerprints.compare_with_edits(none),
        quality_rules.judge(quality_rules.measure(none), labels), packing.pack_documents(none, VOCABULARY),
        language_model.score_documents(held, held),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_packs_what_is_kept(spark, odd, scratch):
    import corpus_pipeline

    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int")
    for name, table in (("odd", odd), ("none", odd.limit(0))):
        table.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
        packed = corpus_pipeline.run(spark, f"{scratch}/{name}")
        assert (packed.count() > 0) == (name == "odd") and "sequence_id" in packed.columns
