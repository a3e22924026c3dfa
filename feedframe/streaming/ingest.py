"""Continuous loading of delivered files and price rows with Structured Streaming.

Progress lives in each query's checkpoint folder, so a stopped query restarts
where it stopped: the file source remembers which files it has read, and the
state store remembers running totals.

The delimited ingest reads landed files line by line in parallel splits, so
no file is read whole, and numbers the lines of each micro-batch from
per-split counts. The JSON ingest reads each file whole, since a JSON
document is one value. Each micro-batch goes to the same parsers the batch
loads use, and writes its clean rows and its quarantine into partitions named
by its batch id, replacing that partition only. A batch replayed after a crash
therefore replaces its own earlier output: every record lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedframe.functions.paths import day_folder_col
from feedframe.operators.dedup import RECORD_KEY, keep_one_per
from feedframe.plans.feeds import csv_records, json_records, split_problems
from feedframe.sinks.writers import write_table
from feedframe.sources.text_files import number_lines, tag_lines

BATCH_COLUMN = "batch_id"
DAY_COLUMN = "load_day"

# The setting for how many tasks look up files.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Columns of an ingested record, and of a quarantined one.
RECORD_SCHEMA = "file_name STRING, record_no BIGINT, field1 BIGINT, group_key STRING, prix DOUBLE"
QUARANTINE_SCHEMA = RECORD_SCHEMA + ", problem STRING"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let the file streams that run meanwhile look up the files of a micro-batch in a few tasks.

    Spark otherwise takes a task for each file, which costs more than reading it where thousands of small files land.
    """
    given = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(given), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, given)


def _batch_limit(files: int | None, size: int | None) -> dict[str, str]:
    """Options of a file stream that end a micro-batch after so many files or so many bytes (Spark takes one of them)."""
    limits = {"maxFilesPerTrigger": files, "maxBytesPerTrigger": size}
    return {name: str(limit) for name, limit in limits.items() if limit}


def landed_files(
    spark: SparkSession,
    landing_dir: str,
    name_from_path: Callable[[F.Column], F.Column],
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of ``(file_name, body)``, one row per file landing under ``landing_dir``.

    ``name_from_path`` turns the file's full path into its catalogue name.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    raw = reader.options(**_batch_limit(max_files_per_trigger, max_bytes_per_trigger)).load(landing_dir)
    return raw.select(name_from_path(F.col("_metadata.file_path")).alias("file_name"), F.col("value").alias("body"))


def landed_lines(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the physical lines of files landing under ``landing_dir``, with their file and split."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    raw = reader.options(**_batch_limit(max_files_per_trigger, max_bytes_per_trigger)).load(landing_dir)
    return raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        "value",
    )


def _write_batch(records: DataFrame, batch_id: int, table_dir: str, quarantine_dir: str) -> None:
    # Two outputs from one micro-batch: keep its parsed records for both writes.
    records = records.persist()
    try:
        clean, quarantine = split_problems(records)
        for df, path in ((clean, table_dir), (quarantine, quarantine_dir)):
            write_table(
                df.withColumn(BATCH_COLUMN, F.lit(batch_id)).hint("rebalance"),  # few files a batch
                path,
                "parquet",
                "overwrite",
                {"partitionOverwriteMode": "dynamic"},
                partition_by=(BATCH_COLUMN,),
            )
    finally:
        records.unpersist()


def start_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    read_catalogue: Callable[[], DataFrame],
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    name_from_path: Callable[[F.Column], F.Column],
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load delimited files as they land.

    ``read_catalogue`` loads the table of files with their separators. It is
    called for each micro-batch, so files catalogued while the stream runs are known.

    A micro-batch has a fixed cost of some seconds. Where many small files land, limit it by
    ``max_bytes_per_trigger``: the number of batches then follows the amount of text, not the number of files.
    Run the stream within :func:`few_listing_tasks` then.
    """
    lines = landed_lines(spark, landing_dir, max_files_per_trigger, max_bytes_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(tag_lines(batch, name_from_path))
        _write_batch(csv_records(numbered, read_catalogue()), batch_id, table_dir, quarantine_dir)

    return _start(lines, each_batch, checkpoint_dir, available_now)


def start_json_ingest(
    spark: SparkSession,
    landing_dir: str,
    read_catalogue: Callable[[], DataFrame],
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    name_from_path: Callable[[F.Column], F.Column],
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load JSON files as they land, each in its declared or detected layout (see :func:`start_csv_ingest`)."""
    files = landed_files(spark, landing_dir, name_from_path, max_files_per_trigger, max_bytes_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(json_records(batch, read_catalogue()), batch_id, table_dir, quarantine_dir)

    return _start(files, each_batch, checkpoint_dir, available_now)


def _start(stream: DataFrame, each_batch, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _price_stream(
    spark: SparkSession, source_dir: str, schema: StructType | str, files: int | None, size: int | None = None
) -> DataFrame:
    return spark.readStream.schema(schema).options(**_batch_limit(files, size)).parquet(source_dir)


def start_dedup_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    table_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append price rows to a Parquet table, dropping rows whose record key was already seen.

    The table itself is the memory of seen keys, so nothing piles up in a state
    store. It is partitioned by the delivery day in the file name; a repeat
    names the same file, so each micro-batch is compared only with the days it
    holds. A replayed batch replaces its own rows. Its rows are gathered by day
    before they are written, so a day gets few files from each batch.
    """
    stored_schema = spark.createDataFrame([], schema).schema.add(DAY_COLUMN, "date").add(BATCH_COLUMN, "long")
    layout = (DAY_COLUMN, BATCH_COLUMN)
    write_table(spark.createDataFrame([], stored_schema), table_dir, "parquet", "append", partition_by=layout)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(DAY_COLUMN, day_folder_col("file_name")).withColumn(BATCH_COLUMN, F.lit(batch_id))
        days = [r[0] for r in rows.select(DAY_COLUMN).distinct().collect()]  # one value per calendar day
        same_day = F.col(DAY_COLUMN).isin([d for d in days if d]) | (F.col(DAY_COLUMN).isNull() & F.lit(None in days))
        earlier = spark.read.schema(stored_schema).parquet(table_dir).where(same_day & (F.col(BATCH_COLUMN) != batch_id))
        fresh = keep_one_per(rows).join(earlier.select(*RECORD_KEY), list(RECORD_KEY), "left_anti")
        dynamic = {"partitionOverwriteMode": "dynamic"}
        by_day = fresh.select(*stored_schema.names).hint("rebalance", DAY_COLUMN)
        write_table(by_day, table_dir, "parquet", "overwrite", dynamic, partition_by=layout)

    rows = _price_stream(spark, source_dir, schema, max_files_per_trigger, max_bytes_per_trigger)
    return _start(rows, each_batch, checkpoint_dir, available_now)


def start_group_totals(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    result_dir: str,
    checkpoint_dir: str,
    *,
    key: str = "group_key",
    value: str = "prix",
    out: str = "somme_prix",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-group totals of a price stream up to date in ``result_dir``.

    Running sums live in the state store; after every micro-batch the complete
    table of totals replaces the previous one.
    """
    rows = _price_stream(spark, source_dir, schema, max_files_per_trigger)
    totals = rows.groupBy(key).agg(F.sum(value).alias(out))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, result_dir, "parquet", "overwrite")

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str, schema: StructType | str = RECORD_SCHEMA) -> DataFrame:
    """The rows an ingest wrote (none yet: an empty table), without its partition columns."""
    return spark.read.schema(schema).parquet(table_dir).drop(BATCH_COLUMN, DAY_COLUMN)
