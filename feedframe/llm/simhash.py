"""Find near-duplicate documents by the distance of their SimHash fingerprints.

Fingerprints are compared exactly, tile by tile. Two that differ in at most ``radius`` bits agree on all but
``radius`` of any set of blocks of their bits, so tiles hold the fingerprints that agree on such a choice of
blocks, and every close pair meets in a tile. Bit counts cut tiles further, since close fingerprints have close
bit counts. Inside a tile numpy compares by exclusive-or and bit counts, and reports components, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.llm.components import component_roots
from feedframe.llm.tables import documents, stored

#: Words per shingle, and the most bits in which near-duplicates differ.
SHINGLE_WORDS, RADIUS = 3, 2
SEED = 42
#: Fingerprints are cut into so many blocks of bits to form tiles.
BLOCKS = 4
#: Shingles whose bits are summed at once, and fingerprints compared at once: bounds a task's memory.
SLAB, TILE = 2**16, 2**10


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words. Fewer words than a shingle form one."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    windows = zip(*(words[i:] for i in range(words_per_shingle)), strict=False) if len(words) >= words_per_shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, windows), repeat(SEED)), ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SLAB):
        counts += np.unpackbits(hashes[at : at + SLAB].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def linked(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """(value, first value of its component) for all but the first, comparing tiles of near bit counts."""
    values = np.unique(values)
    counts = np.bitwise_count(values.view(np.uint64)).astype(np.int64)
    order = np.argsort(counts, kind="stable")
    left, left_counts = values[order], counts[order]
    while len(left) > 1:
        root, frontier = int(left[0]), left[:1]
        left, left_counts = left[1:], left_counts[1:]
        while len(frontier) and len(left):
            hit = np.zeros(len(left), bool)
            for i in range(0, len(frontier), TILE):
                tile = frontier[i : i + TILE]
                own = np.bitwise_count(tile.view(np.uint64))
                low, high = np.searchsorted(left_counts, [int(own.min()) - radius, int(own.max()) + radius + 1])
                for j in range(low, high, TILE):
                    other = left[j : min(high, j + TILE)]
                    near = np.bitwise_count((tile[:, None] ^ other[None, :]).view(np.uint64)) <= radius
                    hit[j : j + len(other)] |= near.any(axis=0)
            frontier = left[hit]
            left, left_counts = left[~hit], left_counts[~hit]
            yield from zip(frontier.tolist(), repeat(root))


def close_links(fingerprints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) that connect all ``fp`` values within ``radius`` bits of each other, directly or in steps."""
    width = -(-64 // blocks)
    masks = [sum(((1 << width) - 1) << (b * width) for b in kept) & (2**64 - 1) for kept in combinations(range(blocks), blocks - radius)]
    masks = [m - 2**64 if m >= 2**63 else m for m in masks]
    band = F.floor(F.bit_count("fp") / (radius + 1)).cast("int")
    bands = F.array_distinct(F.array(band, F.floor((F.bit_count("fp") + radius) / (radius + 1)).cast("int")))
    tiles = fingerprints.select("fp", F.explode(bands).alias("band"))
    tiles = tiles.select("fp", F.explode(F.array(*(F.xxhash64(F.lit(i), "band", F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))).alias("tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def finish(tile: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(tile)) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, len(tile)]
            several = ends - starts > 1
            pairs = [p for s, e in zip(starts[several], ends[several], strict=True) for p in linked(fp[s:e], radius)]
            return pa.record_batch({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

        for batch in batches:
            tile, fp = (batch.column(c).to_numpy() for c in ("tile", "fp"))
            if not len(tile):
                continue
            last = np.searchsorted(tile, tile[-1])  # the batch's last tile may go on in the next batch
            if held and (last or held[0][0][-1] != tile[-1]):
                yield finish(*map(np.concatenate, zip(*held, (tile[:last], fp[:last]), strict=True)))
                held = []
            elif last:
                yield finish(tile[:last], fp[:last])
            held.append((tile[last:], fp[last:]))
        if held:
            yield finish(*map(np.concatenate, zip(*held, strict=True)))

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long")


def with_fingerprint(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``row`` (the whole row of ``docs``), doc_id and ``fp``, the fingerprint of its text."""
    prints = F.arrow_udf(lambda texts: pa.array([fingerprint(x.as_py(), words_per_shingle) for x in texts], pa.int64()), "long")
    return docs.select(F.struct("*").alias("row"), "doc_id", prints("text").alias("fp"))


def with_component(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add ``root``, which names the component that ``radius``-bit steps connect, and its smallest doc_id as ``component_id``.

    Equal fingerprints are linked, that of texts without words included. component_id is null only where all doc_ids
    of a component are. An empty table gives an empty result.
    """
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("least_id"))
    roots = component_roots(close_links(nodes.select("fp"), radius))
    rooted = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    components = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(rooted.select("fp", "root").join(components, "root"), "fp")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each component: that of the smallest doc_id, or any one of equal doc_ids."""
    key = F.xxhash64("doc_id", "text").alias("key")
    prints = with_fingerprint(docs, words_per_shingle).select("doc_id", "fp", F.xxhash64("doc_id", "row.text").alias("key"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    kept = with_component(stored(prints, "simhashes"), radius).groupBy("root").agg(first.alias("first")).select("first.key")
    rows = docs.select(F.struct("*").alias("row"), key).join(kept, "key")
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("key").orderBy("key"))).where("nth = 1").select("row.*")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the component of near-duplicates it belongs to."""
    prints = stored(with_fingerprint(documents(spark, data_dir)).select("doc_id", "fp"), "simhashes")
    return with_component(prints).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
