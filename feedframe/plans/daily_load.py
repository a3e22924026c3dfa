"""Loading each day's delivered Parquet files into one growing table.

The table is partitioned by ``load_day``. Loading a set of days replaces
exactly those days' partitions (dynamic partition overwrite) and leaves every
other day untouched, so a day loaded again after a stop replaces its earlier
rows instead of adding to them. Within a day, rows that a restarted delivery
repeated are kept once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.paths import day_folder_col
from feedframe.operators.dedup import keep_one_per
from feedframe.sinks.writers import write_table


def day_batch(rows: DataFrame, days: Sequence[dt.date] | None) -> DataFrame:
    """The rows of ``days`` (``None``: all rows), one per record, with ``load_day``.

    One range shuffle lays the rows out by day, file and row: each task writes
    few day folders, a large file still spreads over several ranges, and the
    same partitioning serves the removal of repeated rows (the day is part of
    the key, being derived from the file name).
    """
    day = day_folder_col("file_name")
    chosen = (rows if days is None else rows.where(day.isin(list(days)))).withColumn("load_day", day)
    laid_out = chosen.repartitionByRange("load_day", "file_name", "row_in_file")
    return keep_one_per(laid_out, ("load_day", "file_name", "row_in_file"), dealt=True)


def load_days(rows: DataFrame, table: str, days: Sequence[dt.date] | None) -> None:
    """Add or replace ``days`` in ``table``; other days stay as they are.

    ``None`` loads every row, whatever its day (rows outside a day folder go
    to the NULL partition).
    """
    if days is not None and not days:
        return
    write_table(
        day_batch(rows, days),
        table,
        "parquet",
        "overwrite",
        {"partitionOverwriteMode": "dynamic"},
        partition_by=("load_day",),
    )


def backfill(spark: SparkSession, rows: DataFrame, table: str, days: Sequence[dt.date] | None = None) -> None:
    """Load ``days`` (default: every row of every day) in one Spark job.

    Each day is its own partition and replaces only its own earlier rows, so
    loading many days at once gives the same table as loading them one at a
    time, with one scan of the source instead of one per day.
    """
    load_days(rows, table, days)


def stage_by_day(rows: DataFrame, folder: str) -> list[str]:
    """Lay ``rows`` out once in day folders, without repeats; returns the folders' names in date order.

    Rows outside a day folder come last, in a partition of their own.
    """
    write_table(day_batch(rows, None), folder, "parquet", "overwrite", partition_by=("load_day",))
    days = rows.sparkSession.read.parquet(folder).select(F.col("load_day").cast("date")).distinct()
    return [f"load_day={r[0] or '__HIVE_DEFAULT_PARTITION__'}" for r in days.orderBy(F.col("load_day").asc_nulls_last()).collect()]


def load_staged_day(spark: SparkSession, staged: str, table: str, day_folder: str) -> None:
    """Add or replace one day of ``table``, reading only that day's staged folder."""
    write_table(spark.read.parquet(f"{staged}/{day_folder}"), f"{table}/{day_folder}", "parquet", "overwrite")


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    """The loaded table with ``load_day`` as a DATE column."""
    return spark.read.parquet(table).withColumn("load_day", F.col("load_day").cast("date"))
