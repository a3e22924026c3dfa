"""The command-line job run on the delivered data, each run's output read back.

Each function takes a session and the folder holding the tables, runs one job
into a fresh folder under the shared checkpoint folder, and returns what the
job wrote as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.text import decimal_from_text
from feedframe.operators.aggregates import total, total_by
from feedframe.operators.dedup import keep_one_per
from feedframe.plans.daily_load import load_staged_day, read_loaded, stage_by_day
from feedframe.plans.feed_reports import scan_csv
from feedframe.plans.feeds import RECORD_COLUMNS, REQUIRED_COLUMNS, csv_cells, csv_records, json_records, store_json_records
from feedframe.plans.jobs import (
    DEFAULT_OUTPUT_FORMAT,
    job_output,
    job_write_options,
    run_job,
    sorted_export,
    sorted_frame_export,
)
from feedframe.plans.quarantine import LOAD, clean_records, replay, respelled_price, store_first_load
from feedframe.plans.tables import load, table_path
from feedframe.workspace import new_folder
from feedframe.sinks.writers import write_table
from feedframe.sources.delimited import header_split
from feedframe.sources.json_text import read_json_docs

# Reference SQL (DuckDB, tables as views under their names) stating what each job writes.

PRICE_TOTAL_SQL = "SELECT SUM(prix) AS somme_prix FROM price_rows"

PRICE_MEAN_BY_GROUP_SQL = "SELECT group_key, AVG(prix) AS moyenne_prix FROM price_rows GROUP BY group_key"

# JSON Lines keep timestamps to the millisecond.
QUOTES_AS_JSON_LINES_SQL = """
SELECT detail_id, field1, group_key, prix, date_trunc('millisecond', quoted_at) AS quoted_at, valid_on, is_promo,
       tags, attrs, note
FROM price_details
"""

DEDUPLICATED_ROWS_SQL = """
SELECT field1, group_key, prix, file_name, row_in_file, priced_at
FROM (SELECT DISTINCT ON (file_name, row_in_file) * FROM price_rows)
"""

DAILY_LOAD_SQL = """
SELECT field1, group_key, prix, file_name, row_in_file, priced_at,
       TRY_CAST(NULLIF(regexp_extract(file_name, '(?:^|/)incoming/([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)', 1), '')
                AS DATE) AS load_day
FROM (SELECT DISTINCT ON (file_name, row_in_file) * FROM price_rows)
"""


def price_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``sum`` job over the Parquet price rows, CSV output read back."""
    out = run_job(spark, table_path(data_dir, "price_rows"), new_folder(spark, "price-total"), transform="sum")
    return job_output(spark, out, schema="somme_prix DOUBLE")


def group_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``groupby`` job over the Parquet price rows, CSV output read back."""
    out = run_job(spark, table_path(data_dir, "price_rows"), new_folder(spark, "group-total"), transform="groupby")
    return job_output(spark, out, schema="group_key STRING, somme_prix DOUBLE")


def group_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``groupby_avg`` job over the Parquet price rows, CSV output read back."""
    out = run_job(
        spark, table_path(data_dir, "price_rows"), new_folder(spark, "group-mean"), transform="groupby_avg"
    )
    return job_output(spark, out, schema="group_key STRING, moyenne_prix DOUBLE")


def sorted_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``sort`` job over the Parquet price rows, with each row's place in the written output."""
    return sorted_export(spark, table_path(data_dir, "price_rows"), new_folder(spark, "sorted-export"))


def format_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job without a transformation: price quotes from Parquet to JSON Lines, read back."""
    source = table_path(data_dir, "price_details")
    out = run_job(spark, source, new_folder(spark, "quotes-json"), output_format="json")
    return job_output(spark, out, "json", schema=spark.read.parquet(source).schema)


def csv_feed_group_total_job(
    spark: SparkSession, data_dir: str, destination: str | None = None, output_format: str = DEFAULT_OUTPUT_FORMAT
) -> DataFrame:
    """Group totals over every delimited file read with its own separator and header.

    Files whose header lacks prix or group_key are left out, and recorded as
    a Parquet table beside the output (see :func:`csv_files_left_out`).
    """
    out = destination or new_folder(spark, "csv-feed-group-total")
    cells = csv_cells(load(spark, data_dir, "csv_lines"), load(spark, data_dir, "feed_files"))
    usable = cells.where("has_required").select("group_key", decimal_from_text("prix_text").alias("prix"))
    write_table(csv_files_left_out(spark, data_dir), out + "-left-out", "parquet")
    write_table(total_by(usable), out, output_format, options=job_write_options(output_format))
    return job_output(spark, out, output_format, schema="group_key STRING, somme_prix DOUBLE")


def csv_files_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited files a group-total job leaves out because a needed column is missing.

    Headers are read as the total reads them, quoted names included.
    """
    heads = header_split(load(spark, data_dir, "csv_lines"), load(spark, data_dir, "feed_files"))
    names = F.transform("names", lambda name: F.coalesce(name, F.lit("")))
    missing = F.array_except(F.array(*map(F.lit, REQUIRED_COLUMNS)), F.transform(names, F.lower))
    return heads.select("file_name", names.alias("header"), missing.alias("missing")).where(F.size("missing") > 0)


def json_feed_total_job(
    spark: SparkSession, data_dir: str, destination: str | None = None, output_format: str = DEFAULT_OUTPUT_FORMAT
) -> DataFrame:
    """Total prix over every record of every JSON file, each read in its own layout.

    Text that does not parse is no record. It is kept aside in the folder
    ``<output>-records/kind=corrupt``, and its count is logged. The files are
    parsed once; the total reads the stored records.
    """
    out = destination or new_folder(spark, "json-feed-total")
    recs = read_json_docs(load(spark, data_dir, "json_docs"), load(spark, data_dir, "feed_files"))
    kept = store_json_records(recs.select("file_name", "record_no", "prix", "corrupt_record"), out + "-records")
    write_table(total(kept.where("kind = 'record'")), out, output_format, options=job_write_options(output_format))
    return job_output(spark, out, output_format, schema="somme_prix DOUBLE")


def json_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON records that do not parse, with their text, as :func:`json_feed_total_job` keeps them aside."""
    recs = read_json_docs(load(spark, data_dir, "json_docs"), load(spark, data_dir, "feed_files"))
    return recs.where("corrupt_record IS NOT NULL").selectExpr("file_name", "record_no", "corrupt_record AS text")


def csv_sorted_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``sort`` job on the comma-separated records, whose prix is text, with positions."""
    return sorted_frame_export(scan_csv(spark, data_dir), new_folder(spark, "csv-sorted-export"))


def drop_repeated_deliveries(df: DataFrame) -> DataFrame:
    """A caller's own step: keep one row per delivered record, dropping restarted-load repeats."""
    return keep_one_per(df)


def custom_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job with a caller's own step between reader and writer, Parquet output read back."""
    out = run_job(
        spark,
        table_path(data_dir, "price_rows"),
        new_folder(spark, "custom-step"),
        transform=drop_repeated_deliveries,
        output_format="parquet",
    )
    return job_output(spark, out, "parquet")


def daily_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery days into one table, one at a time in date order.

    The rows are laid out by day once, so no load scans another day. Each load replaces only its own day, so a run that
    stopped can start again anywhere.
    """
    staged, table = new_folder(spark, "staged-days"), new_folder(spark, "daily-load")
    for day_folder in stage_by_day(load(spark, data_dir, "price_rows"), staged):
        load_staged_day(spark, staged, table, day_folder)
    return read_loaded(spark, table)


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delimited and JSON files, then recover the records whose price only needed another reading.

    A price with a decimal comma (``12,50``) or given as JSON text moves its record from the quarantine to the clean
    table. Returns the recovered records.
    """
    root, files = new_folder(spark, "replayed-feed"), load(spark, data_dir, "feed_files")
    from_csv = csv_records(load(spark, data_dir, "csv_lines"), files, spelling=True)
    from_json = json_records(load(spark, data_dir, "json_docs"), files, spelling=True)
    tagged = [from_csv.withColumn("source_format", F.lit("csv")), from_json.withColumn("source_format", F.lit("json"))]
    store_first_load(tagged[0].unionByName(tagged[1]), root)
    number = replay(spark, root, respelled_price)
    return clean_records(spark, root).where(F.col(LOAD) == number).select("source_format", *RECORD_COLUMNS)
