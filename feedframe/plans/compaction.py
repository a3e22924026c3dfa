"""Rewriting many small delivered Parquet files as few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.sinks.writers import write_table

# Size up to which a month is a single file.
FILE_BYTES = 128 * 2**20


def compact_by_month(rows: DataFrame, files: DataFrame, destination: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Store ``rows``, read from small Parquet files, in a folder per month of arrival; returns the stored table.

    ``files`` gives each ``file_name`` its ``arrived_at``. Every row is kept as it is, repeats included, with
    ``arrival_month``, the month's first day; rows of unlisted files go to a folder of their own. A month becomes as many
    files as its small files' sizes call for. The source stays unchanged, and a rerun replaces the whole destination.
    """
    month = F.trunc(F.col("arrived_at").cast("date"), "month").alias("arrival_month")
    months = files.select("file_name", month)
    source = rows.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size"))
    dated = source.join(months, "file_name", "left")
    # one row per small file, then one per month
    sizes = dated.groupBy("arrival_month", "_path").agg(F.max("_size").alias("_size")).groupBy("arrival_month").agg(F.sum("_size").alias("_bytes"))
    sizes = sizes.select(F.col("arrival_month").alias("_month"), F.ceil(F.col("_bytes") / file_bytes).alias("_files"))
    parted = dated.join(F.broadcast(sizes), F.col("arrival_month").eqNullSafe(F.col("_month")))
    part = F.pmod(F.xxhash64("file_name", F.monotonically_increasing_id()), F.col("_files"))
    laid_out = parted.withColumn("_part", part).repartition("arrival_month", "_part").select(*rows.columns, "arrival_month")
    write_table(laid_out, destination, "parquet", options={"partitionOverwriteMode": "static"}, partition_by=("arrival_month",))
    stored = rows.sparkSession.read.schema(laid_out.schema).parquet(destination)
    return stored.select(*rows.columns, "arrival_month")
