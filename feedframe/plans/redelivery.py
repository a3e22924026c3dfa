"""A table of price records in which a file delivered again replaces its earlier version as a whole.

Each delivery is stored as a load of its own under ``rows/load=N``, and the names of the files it replaces under
``replaced/load=N``. The names are written last and complete the load. The table's records are, for each file, those of
its last complete delivery; a corrected file without records has none. So a correction never rewrites other files, and
one that stopped half-way leaves the earlier version standing until it is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.paths import exists
from feedframe.operators.dedup import keep_one_per
from feedframe.sinks.writers import write_table


def store_deliveries(rows: DataFrame, table: str) -> None:
    """Start the table with first deliveries; rows that a restarted load repeated are kept once."""
    write_table(keep_one_per(rows), f"{table}/rows/load=0", "parquet")


def last_load(spark: SparkSession, table: str) -> int:
    """The number of the last complete load."""
    n = 0
    while exists(spark, f"{table}/replaced/load={n + 1}/_SUCCESS"):
        n += 1
    return n


def reload_files(rows: DataFrame, files: DataFrame, table: str) -> int:
    """Replace the records of ``files`` (their ``file_name``) by ``rows``; returns the number of the load."""
    load = last_load(rows.sparkSession, table) + 1
    write_table(keep_one_per(rows), f"{table}/rows/load={load}", "parquet")
    write_table(files.select("file_name").distinct(), f"{table}/replaced/load={load}", "parquet")
    return load


def current_records(spark: SparkSession, table: str) -> DataFrame:
    """The records of each file's last complete delivery."""
    last = last_load(spark, table)
    rows = spark.read.parquet(f"{table}/rows").where(F.col("load") <= last)
    if last == 0:
        return rows.drop("load")
    # one row per file that was ever corrected
    since = spark.read.parquet(f"{table}/replaced").where(F.col("load") <= last).groupBy("file_name").agg(F.max("load").alias("since"))
    return rows.join(since, "file_name", "left").where("since IS NULL OR load >= since").select(*[c for c in rows.columns if c != "load"])
