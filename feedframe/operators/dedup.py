"""Dropping rows that a restarted load delivered a second time.

Restarted appends repeat a leading run of a file's rows; the copies are equal
in every column, so keeping any one row per ``(file_name, row_in_file)`` is
exact. The rows are grouped on the record key and on every variable-width
column (text, binary, nested), and the fixed-width columns (numbers, dates,
times, flags) are taken from any row of the group. Because copies are equal,
that is one row per key, and every aggregation buffer has a fixed width, so
Spark runs it as a hash aggregate. Few rows are copies, so they are dealt by the
record identity before they are grouped: a task that reads millions of rows
never holds them all, and even the largest file is spread over all partitions.

Select the columns a report needs before calling, so that the scan reads only
those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from feedframe.operators.spread import spread_by

# Columns that identify a delivered price record.
RECORD_KEY = ("file_name", "row_in_file")

# The same with the block of a record, for rows dealt by :func:`in_blocks`.
BLOCK_KEY = ("file_name", "_block", "row_in_file")

# Rows of a file in one block.
BLOCK_ROWS = 1024


def in_blocks(price_rows: DataFrame) -> DataFrame:
    """Price rows with their ``_block``, dealt over every task block by block; copies are in the same one.

    Every row holds its file's name. Side by side, such rows take less room in a shuffle than dealt one by one, and a
    large file is still spread over all partitions.
    """
    return spread_by(price_rows.withColumn("_block", F.floor(F.col("row_in_file") / BLOCK_ROWS)), "file_name", "_block")


def _fixed_width(t: DataType) -> bool:
    if isinstance(t, DecimalType):
        return t.precision <= 18
    return isinstance(t, (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType))


def keep_one_per(df: DataFrame, keys: Sequence[str] = RECORD_KEY, *, dealt: bool = False) -> DataFrame:
    """One row per distinct ``keys``; the rows sharing a key must be copies.

    ``dealt`` says that a shuffle just before already put equal keys into one task.
    """
    keys = list(keys)
    rest = [f for f in df.schema.fields if f.name not in keys]
    fixed = [f.name for f in rest if _fixed_width(f.dataType)]
    grouped_too = [f.name for f in rest if not _fixed_width(f.dataType)]
    df = df if dealt else spread_by(df, *keys)
    if not fixed or any(isinstance(f.dataType, MapType) for f in rest):
        return df.dropDuplicates(keys)
    kept = df.groupBy(*keys, *grouped_too).agg(*[F.first(c).alias(c) for c in fixed])
    return kept.select(*df.columns)


def copies_per(df: DataFrame, keys: Sequence[str] = RECORD_KEY, *, dealt: bool = False) -> DataFrame:
    """One row per distinct ``keys`` with ``n_copies``, the number of its rows, dealt as in :func:`keep_one_per`."""
    df = df.select(*keys)
    return (df if dealt else spread_by(df, *keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_copies"))
