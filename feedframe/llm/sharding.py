"""Cut a corpus into shards of bounded size by extendible hashing.

Every document has a string of hash bits. A shard is a prefix of that string, and the directory lists
the prefixes in use. The corpus starts as one shard (the empty prefix). Only a shard above the byte limit
is split, on its next bit, so later growth moves only the documents of the shards that overflow.

The first 64 bits come from the document's key, so a key leads to its shard. The next 64 come from the
content: they split a key that holds too many rows by itself.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.tables import documents, stored

#: Largest shard in bytes of text; a data loader fetches shards of this size whole.
SHARD_BYTES = 16 * 2**20
#: A histogram cell holds about a 2 ** -SPARE_BITS part of a full shard.
SPARE_BITS = 3
HASH_BITS = 128


def _prefix(depth: int) -> Column:
    bits = F.concat(*(F.lpad(F.bin(h), 64, "0") for h in ("key_hash", "content_hash")))
    return F.substring(bits, 1, depth)


def _summed(rows: DataFrame, node: Column) -> DataFrame:
    """Size of each node, and whether another bit could ever split it."""
    return rows.groupBy(node.alias("node")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        *(f(h).alias(f"{name}_{h}") for h in ("key_hash", "content_hash") for name, f in (("least", F.min), ("most", F.max))),
    )


def _leaves(cells: DataFrame, depth: int, limit: int) -> DataFrame:
    """(cell, shard, shard_bytes) for each histogram cell; shard is null where the cell itself must be split."""
    paths = cells.select(F.col("node").alias("cell"), F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth"), *cells.columns[1:])
    paths = paths.withColumn("node", F.expr("substring(cell, 1, depth)"))
    nodes = paths.groupBy("node").agg(
        F.sum("n_bytes").alias("shard_bytes"),
        *((F.min if c.startswith("least") else F.max)(c).alias(c) for c in cells.columns[2:]),
    )
    whole = (F.col("shard_bytes") <= limit) | (
        (F.col("least_key_hash") == F.col("most_key_hash")) & (F.col("least_content_hash") == F.col("most_content_hash"))
    )
    fitting = nodes.where(whole).select("node", "shard_bytes")
    found = paths.select("cell", "depth", "node").join(fitting, "node", "left")
    first = F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct("depth", F.col("node").alias("shard"), "shard_bytes")))
    return found.groupBy("cell").agg(first.alias("leaf")).select("cell", "leaf.shard", "leaf.shard_bytes")


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, n_bytes, shard (its bit prefix) and shard_bytes.

    A null text has no bytes; null keys share one key hash. Equal rows have equal bits and stay together.
    A shard exceeds ``max_bytes`` only where it holds a single document, or equal rows, above the limit.
    An empty table gives an empty result. Other columns are ignored.
    """
    rows = stored(
        docs.select(
            F.col(key),
            F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
            F.xxhash64(F.lit("key"), key).alias("key_hash"),
            F.xxhash64(F.lit("content"), key, text).alias("content_hash"),
        ),
        "shard-sizes",
    )
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(HASH_BITS, max(0, ceil(log2(max(1.0, total / max_bytes)))) + SPARE_BITS)
    placed, rest = [], rows
    while True:
        leaves = stored(_leaves(_summed(rest, _prefix(depth)), depth, max_bytes), "shard-directory")
        joined = rest.withColumn("cell", _prefix(depth)).join(leaves, "cell")
        placed.append(joined.where("shard IS NOT NULL").select(key, "n_bytes", "shard", "shard_bytes"))
        if depth == HASH_BITS or leaves.where("shard IS NULL").isEmpty():
            return reduce(DataFrame.unionByName, placed)
        rest = joined.where("shard IS NULL").select(rows.columns)
        depth = min(HASH_BITS, depth + SPARE_BITS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with the size of document and shard."""
    return assign_shards(documents(spark, data_dir))
