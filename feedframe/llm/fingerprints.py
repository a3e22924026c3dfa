"""Document fingerprints from content-defined chunks.

A gear hash rolls over the bytes of a text; a chunk ends where the hash has enough zero bits. Normalised
chunking asks for more zero bits before the usual chunk length and for fewer after it, so lengths gather
around it. Boundaries depend on nearby bytes only: text that moves keeps its chunks. The fingerprint is the
set of chunk digests with their lengths, so the length of shared chunks measures how much of one text the
other contains.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.tables import cut_points, documents, text_or_empty

#: Shortest, usual and longest chunk in bytes.
SHORTEST, USUAL, LONGEST = 8, 32, 128
#: Zero bits asked for before and after the usual length.
STRICT_BITS, LOOSE_BITS = 6, 4
#: The fingerprint writes a chunk as 8 hexadecimal digits of its CRC-32 and 2 of its length.
CHUNK_DIGITS = 10
#: A random word per byte value, from a fixed seed so that fingerprints stay comparable.
GEAR = np.random.RandomState(7).randint(0, 2**32, 256, np.uint64).astype(np.uint32)


def _rolled(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: the last 32 bytes' words, each shifted by its distance."""
    out = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        longer = out.copy()
        longer[step:] += out[:-step] << np.uint32(step)
        out = longer
    return out


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    zeros = _rolled(np.frombuffer(data, np.uint8)) >> np.uint32(32 - STRICT_BITS)
    loose = np.flatnonzero(zeros >> np.uint32(STRICT_BITS - LOOSE_BITS) == 0) + 1
    strict = (zeros[loose - 1] == 0).tolist()
    ends, start, n = [], 0, len(data)
    for end, is_strict in zip(loose.tolist(), strict, strict=True):
        while end - start > LONGEST:
            start += LONGEST
            ends.append(start)
        if end - start >= (SHORTEST if is_strict else USUAL):
            ends.append(end)
            start = end
    while n - start > LONGEST:
        start += LONGEST
        ends.append(start)
    return ends if start == n else [*ends, n]


def fingerprint(text: str) -> str:
    """The distinct chunks of ``text``, in sorted order; empty for an empty text."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return ""
    chunks, start = set(), 0
    for end in chunk_ends(data):
        chunks.add("%08x%02x" % (zlib.crc32(data[start:end]), end - start))
        start = end
    return "".join(sorted(chunks))


def containment(one: str, other: str) -> float:
    """The part of ``one``'s chunks, by length, that ``other`` has too. Two empty fingerprints are alike."""
    parts = [{f[i : i + CHUNK_DIGITS] for i in range(0, len(f), CHUNK_DIGITS)} for f in (one, other)]
    if not parts[0] or not parts[1]:
        return float(parts[0] == parts[1])
    length = lambda chunks: sum(int(c[-2:], 16) for c in chunks)
    return length(parts[0] & parts[1]) / length(parts[0])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``row`` (the whole row of ``docs``) and ``fingerprint``; a null text counts as empty."""
    texts = F.arrow_udf(lambda texts: pa.array([fingerprint(x.as_py() or "") for x in texts], pa.string()), "string")
    return docs.select(F.struct("*").alias("row"), texts("text").alias("fingerprint"))


def _in_order(docs: DataFrame) -> DataFrame:
    """Rows (slice, guest, doc_id, text) placed so that each document's successor by descending doc_id follows it.

    A slice is a range of doc_id and lies in one partition. The first document of a slice is also the guest at the
    end of the slice before it (of the last slice for the very first), so no order over the whole table is needed.
    Rows without a doc_id come last; equal doc_ids are ordered by a hash of the text.
    """
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce("doc_id", F.lit(-(2**63)))
    slice_of = F.size(F.filter(F.lit(cut_points(docs, "doc_id", slices) or [-(2**63)]), lambda c: c > place))
    rows = docs.select("doc_id", text_or_empty().alias("text"), place.alias("place"), slice_of.alias("slice"))
    rows = rows.withColumn("tie", F.xxhash64("text"))

    firsts = rows.groupBy("slice").agg(F.max(F.struct("place", "tie")).alias("first")).orderBy("slice").collect()  # a row per slice
    hosts = [(r.first.place, r.first.tie, firsts[i - 1].slice) for i, r in enumerate(firsts)]
    hosts = spark.createDataFrame(hosts, "place long, tie long, host int")
    rows = rows.join(F.broadcast(hosts), ["place", "tie"], "left")
    own, as_guest = F.struct("slice", F.lit(False).alias("guest")), F.struct(F.col("host").alias("slice"), F.lit(True).alias("guest"))
    seats = F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, as_guest))
    seated = rows.select(F.explode(seats).alias("seat"), "doc_id", "text", "place", "tie").select("seat.*", "doc_id", "text", "place", "tie")
    order = ["slice", "guest", F.desc("place"), F.desc("tie")]
    return seated.repartition(slices, "slice").sortWithinPartitions(*order).select("slice", "guest", "doc_id", "text")


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``, as far as that goes."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


_COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                       ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before = None
    for batch in batches:
        out = []
        for slice_, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own = fingerprint(text)
            if before and before[0] == slice_:
                _, last_id, last_text, last = before
                changed = edited(last_text, text)
                digest = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
                changed = fingerprint(changed)
                out.append((last_id, len(last_text), digest, last, changed, containment(last, changed), containment(last, own)))
            before = None if guest else (slice_, doc_id, text, own)
        columns = list(zip(*out, strict=True)) or [()] * len(_COMPARED)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _COMPARED, strict=True)], _COMPARED)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How much of each document its edited text and the next document contain, by fingerprint.

    The next document has the next smaller doc_id; after the last comes the first. The edited text replaces the last
    third by the next document's start. A null text counts as empty. An empty table gives an empty result.
    """
    kinds = {pa.int64(): "long", pa.string(): "string", pa.float64(): "double"}
    return _in_order(docs).mapInArrow(_compare, ", ".join(f"{f.name} {kinds[f.type]}" for f in _COMPARED))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, held against an edited copy and the next document."""
    return compare_with_edits(documents(spark, data_dir))
