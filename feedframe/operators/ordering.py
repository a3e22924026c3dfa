"""Sorting a whole table, and numbering rows in their sorted or stored order.

A sort is a range shuffle: Spark samples the key, cuts it into ranges and sorts
each range in its own task, so part ``i`` of the output holds only keys not
above those of part ``i + 1``. Nothing is ever gathered into one task.

Positions are numbered without a global window: the sorted table is first made
stable (checkpointed to the shared checkpoint folder, so a lost executor cannot
reshuffle ties), each partition is counted, the small table of per-partition
counts gives every partition its offset, and each row adds its place within
its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from feedframe.operators.aggregates import VALUE
from feedframe.workspace import checkpointed

# monotonically_increasing_id keeps the partition id above this many bits.
_ROW_BITS = 33


def sort_by(df: DataFrame, value: str = VALUE, tie_break: Sequence[str] = ()) -> DataFrame:
    """All rows ordered by ``value`` ascending: NULL first, NaN last, after +infinity.

    Text sorts as text (``10`` before ``9``). Ties come in no particular order
    unless ``tie_break`` columns are named. Without them, a hash of the whole
    row orders ties, so that a value shared by a large share of the rows (many
    NULL prices, say) is spread over several range partitions instead of
    landing in one task.
    """
    keys = [F.col(value).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    if not tie_break:
        keys.append(_row_hash(df))
    return df.orderBy(*keys)


def _row_hash(df: DataFrame):
    hashable = [F.col(f"`{f.name}`") for f in df.schema.fields if not isinstance(f.dataType, MapType)]
    return F.xxhash64(*hashable) if hashable else F.lit(0)


def number_partitions(df: DataFrame, out: str = "position") -> DataFrame:
    """Add ``out``: 1-based place of each row when partitions are read in order.

    ``df`` must be stable, i.e. checkpointed or read from stored files, so that
    both passes over it see the same rows in the same partitions.
    """
    tagged = df.withColumns(
        {
            "_part": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the number of partitions bounds this table.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_row") + 1).cast("bigint"))
        .drop("_part", "_row", "_offset")
    )


def stable(df: DataFrame) -> DataFrame:
    """The table materialised in the session's checkpoint folder, lineage cut."""
    return checkpointed(df)


def sort_with_position(
    df: DataFrame, value: str = VALUE, tie_break: Sequence[str] = (), out: str = "position"
) -> DataFrame:
    """The sorted table with ``out``, each row's 1-based place in the sorted result."""
    return number_partitions(stable(sort_by(df, value, tie_break)), out)


def number_stored_rows(df: DataFrame, out: str = "position", whole_files: bool = False) -> DataFrame:
    """Number rows of a stored dataset by part-file name, then row order in the file.

    Parquet tells each row's place in its file. Text formats don't; with ``whole_files`` the place comes from the running
    ids of a scan that never splits a file. The per-file table of counts is one row per part file.
    """
    place = F.monotonically_increasing_id() if whole_files else F.col("_metadata.row_index")
    rows = df.select("*", F.col("_metadata.file_name").alias("_file"), place.alias("_idx"))
    counts = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    offsets = counts.select(
        "_file",
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        rows.join(F.broadcast(offsets), "_file")
        .withColumn(out, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("bigint"))
        .drop("_file", "_idx", "_first", "_offset")
    )
