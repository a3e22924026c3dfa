"""Shared pieces of the corpus jobs: stored tables, words and bytes of a text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.workspace import new_folder

#: A word is a run of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: ASCII white space, as a set of characters to trim or split at.
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back, so a lost executor costs no recomputation."""
    folder = new_folder(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def look_up(rows: DataFrame, found: DataFrame, key: str, common: Column) -> DataFrame:
    """``rows`` with the other columns of ``found`` by ``key``, which is unique there; nulls where it is missing.

    ``common`` marks the keys of ``found`` that many rows share. There must be few of them: they are broadcast, so no task
    gets all of their rows. Rows without a key are spread over the tasks too.
    """
    values = F.struct(*(c for c in found.columns if c != key))
    near = found.where(common).select(F.col(key).alias("near_key"), values.alias("near"))
    far = found.where(~common).select(F.col(key).alias("far_key"), F.xxhash64(key).alias("far_turn"), values.alias("far"))
    columns = rows.columns
    rows = rows.join(F.broadcast(near), F.col(key) == F.col("near_key"), "left")
    open_still = F.col("near_key").isNull() & F.col(key).isNotNull()
    turn = F.when(open_still, F.xxhash64(key)).otherwise(F.monotonically_increasing_id())
    rows = rows.withColumn("turn", turn).join(far, (F.col(key) == F.col("far_key")) & (F.col("turn") == F.col("far_turn")), "left")
    return rows.select(*columns, F.coalesce("near", "far").alias("found")).select(*columns, "found.*")


def cut_points(df: DataFrame, column: str, parts: int) -> list[int]:
    """Values of an integer column that cut its rows into about equal ``parts``; none for an empty table."""
    return [int(c) for c in df.approxQuantile(column, [i / parts for i in range(1, parts)], 0.25 / parts)] if parts > 1 else []


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, UPPER, LOWER)
