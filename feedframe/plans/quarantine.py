"""Moving repaired records from the quarantine to the clean table, so that a stop never loses or doubles one.

Both tables lie under one root, each as a series of loads: ``kind=clean/load=N`` and ``kind=quarantine/load=N``. Load 0
is the first load. A replay reads the last complete quarantine N, adds what it can repair to the clean table as load N + 1,
then writes the rest as quarantine N + 1, which completes the move. The clean table is all of its loads; the quarantine is
its last complete one. A replay that stopped half-way is run again from the same quarantine and replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.paths import exists
from feedframe.functions.text import decimal_with_any_mark
from feedframe.plans.feeds import KIND
from feedframe.sinks.writers import write_table

LOAD = "load"


def store_first_load(records: DataFrame, root: str) -> None:
    """Store records by ``problem``: without one they are clean, with one they are quarantined."""
    kind = F.when(F.col("problem").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    records = records.withColumns({KIND: kind, LOAD: F.lit(0)})
    write_table(records, root, "parquet", options={"partitionOverwriteMode": "static"}, partition_by=(KIND, LOAD))


def last_load(spark: SparkSession, root: str) -> int:
    """The number of the last complete quarantine."""
    n = 0
    while exists(spark, f"{root}/{KIND}=quarantine/{LOAD}={n + 1}/_SUCCESS"):
        n += 1
    return n


def clean_records(spark: SparkSession, root: str) -> DataFrame:
    """All clean records, with the ``load`` that brought each."""
    return spark.read.parquet(f"{root}/{KIND}=clean")


def quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    """The records in quarantine now."""
    return spark.read.parquet(f"{root}/{KIND}=quarantine/{LOAD}={last_load(spark, root)}")


def replay(spark: SparkSession, root: str, repaired_price: Callable[[DataFrame], Column]) -> int:
    """Move the records whose price ``repaired_price`` gives to the clean table; returns the number of this load."""
    held, load = quarantined_records(spark, root), last_load(spark, root) + 1
    price = repaired_price(held)
    good = held.where(price.isNotNull()).withColumns({"prix": price, "problem": F.lit(None).cast("string")})
    write_table(good, f"{root}/{KIND}=clean/{LOAD}={load}", "parquet")
    write_table(held.where(price.isNull()), f"{root}/{KIND}=quarantine/{LOAD}={load}", "parquet")
    return load


def respelled_price(held: DataFrame) -> Column:
    """The price of a record that was set aside only because it is spelt with a comma or as JSON text."""
    return F.when(held["problem"] == "bad_prix", decimal_with_any_mark(held["prix_text"]))
