"""Dealing rows over enough tasks for what they take in memory.

Spark merges the partitions of a shuffle until each holds a set number of compressed bytes. Delivered text and repeated
file names compress so well that such a task needs more than a gigabyte once it sorts or groups its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one task, over as many tasks as the session sets for a shuffle, never merged."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
