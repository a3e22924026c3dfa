"""Price reports over stored tables: totals, means, sorts and per-file or per-day results.

Each function takes a session and the folder holding the tables, and returns a
lazy DataFrame. Reports over the Parquet price rows count each delivered row
once where restarted loads repeated rows, except the plain job totals, which
count rows as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.paths import day_folder_col
from feedframe.operators.aggregates import (
    mean_by,
    total,
    total_and_count_by,
    total_and_mean_by,
    total_by,
)
from feedframe.operators.dedup import RECORD_KEY, keep_one_per
from feedframe.operators.ordering import sort_with_position
from feedframe.operators.transforms import apply_transform
from feedframe.plans.tables import load
from feedframe.workspace import new_folder
from feedframe.sinks.writers import write_table


# Reference SQL (DuckDB, tables as views under their names) stating what each report returns.

QUOTE_TOTAL_SQL = "SELECT CAST(SUM(prix) AS DECIMAL(22,2)) AS somme_prix FROM price_details"

QUOTE_TOTAL_BY_GROUP_SQL = """
SELECT group_key, CAST(SUM(prix) AS DECIMAL(22,2)) AS somme_prix
FROM price_details GROUP BY group_key
"""

# The mean in millionths, rounded half away from zero, from exact sums of cents.
QUOTE_MEAN_BY_GROUP_SQL = """
WITH g AS (
  SELECT group_key, SUM(CAST(prix * 100 AS HUGEINT)) AS cents, COUNT(prix) AS n
  FROM price_details GROUP BY group_key
)
SELECT group_key,
       CASE WHEN n > 0 THEN CAST(CAST(sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)) AS DECIMAL(38,0))
                                 * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(16,6)) END AS moyenne_prix
FROM g
"""

PRICE_TOTAL_AND_MEAN_BY_GROUP_SQL = """
SELECT group_key, SUM(prix) AS somme_prix, AVG(prix) AS moyenne_prix FROM price_rows GROUP BY group_key
"""

PRICE_TOTAL_BY_GROUP_SQL = "SELECT group_key, SUM(prix) AS somme_prix FROM price_rows GROUP BY group_key"

QUOTES_UNCHANGED_SQL = """
SELECT detail_id, field1, group_key, prix, quoted_at, valid_on, is_promo, tags, attrs, note FROM price_details
"""

QUOTES_BY_PRICE_SQL = """
SELECT detail_id, field1, group_key, prix, quoted_at, valid_on, is_promo, tags, attrs, note,
       CAST(ROW_NUMBER() OVER (ORDER BY prix ASC NULLS FIRST, detail_id) AS BIGINT) AS position
FROM price_details
"""

DEDUPLICATED_TOTALS_BY_GROUP_SQL = """
SELECT group_key, SUM(prix) AS somme_prix, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM (SELECT DISTINCT ON (file_name, row_in_file) * FROM price_rows)
GROUP BY group_key
"""

DEDUPLICATED_TOTALS_BY_FILE_SQL = """
SELECT file_name, group_key, SUM(prix) AS somme_prix
FROM (SELECT DISTINCT ON (file_name, row_in_file) * FROM price_rows)
GROUP BY file_name, group_key
"""

LATE_PRICES_BY_DAY_SQL = """
SELECT CAST(f.arrived_at AS DATE) AS arrival_day,
       CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE r.priced_at < f.arrived_at - INTERVAL 1 DAY) AS BIGINT) AS n_late
FROM (SELECT DISTINCT ON (file_name, row_in_file) * FROM price_rows) r
JOIN feed_files f USING (file_name)
GROUP BY ALL
"""

LATENESS_BY_SENDER_SQL = """
SELECT f.sender,
       CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE r.priced_at < f.arrived_at - INTERVAL 1 DAY) AS BIGINT) AS n_late,
       MAX(date_diff('second', r.priced_at, f.arrived_at)) / 3600.0 AS max_delay_hours
FROM (SELECT DISTINCT ON (file_name, row_in_file) * FROM price_rows) r
JOIN feed_files f USING (file_name)
GROUP BY f.sender
"""

DEDUPLICATED_TOTALS_BY_DAY_SQL = """
SELECT TRY_CAST(NULLIF(regexp_extract(file_name, '(?:^|/)incoming/([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)', 1), '')
                AS DATE) AS arrival_day,
       group_key, SUM(prix) AS somme_prix
FROM (SELECT DISTINCT ON (file_name, row_in_file) * FROM price_rows)
GROUP BY ALL
"""


def sum_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total of the quotes' DECIMAL prices, as one row."""
    return total(load(spark, data_dir, "price_details"))


def sum_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total of the quotes' prices per group."""
    return total_by(load(spark, data_dir, "price_details"))


def avg_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quote price per group, DECIMAL rounded half up at the sixth decimal."""
    return mean_by(load(spark, data_dir, "price_details"))


def group_total_and_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean price per group of the price rows, in one pass."""
    return total_and_mean_by(load(spark, data_dir, "price_rows"))


def named_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transformation named ``GroupBy`` (per-group total) over the price rows."""
    return apply_transform(load(spark, data_dir, "price_rows"), "GroupBy")


def passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quotes handed on unchanged, as a job without a transformation does."""
    return apply_transform(load(spark, data_dir, "price_details"), "")


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """All quotes by price ascending (NULL first, ties by id) with their 1-based position."""
    return sort_with_position(load(spark, data_dir, "price_details"), "prix", tie_break=("detail_id",))


def duplicate_delivery_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: total price and row count after dropping rows loaded twice."""
    rows = keep_one_per(load(spark, data_dir, "price_rows").select(*RECORD_KEY, "group_key", "prix"))
    return total_and_count_by(rows, "group_key", "prix", "somme_prix", "n_rows")


def per_file_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group total of every delivered Parquet file on its own, in one distributed pass."""
    rows = keep_one_per(load(spark, data_dir, "price_rows").select(*RECORD_KEY, "group_key", "prix"))
    return total_by(rows, ["file_name", "group_key"])


def daily_group_totals(rows: DataFrame) -> DataFrame:
    """Per delivery day (from the ``incoming/YYYY-MM-DD/`` folder) and group: total price."""
    days = keep_one_per(rows.select(*RECORD_KEY, "group_key", "prix")).withColumn(
        "arrival_day", day_folder_col("file_name")
    )
    return days.groupBy("arrival_day", "group_key").agg(F.sum("prix").alias("somme_prix"))


def daily_folder_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group totals of each day's folder, written as one result folder per day, read back."""
    result = daily_group_totals(load(spark, data_dir, "price_rows"))
    out = new_folder(spark, "daily-group-totals")
    # Each day's result is already aggregated (one row per group), so gathering a
    # day into one task writes one file per day folder instead of one per task.
    write_table(result.repartition("arrival_day"), out, "parquet", partition_by=("arrival_day",))
    back = spark.read.parquet(out)
    return back.select(F.col("arrival_day").cast("date"), "group_key", "somme_prix")


def late_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: delivered price rows, and those priced more than a day before their file arrived.

    Rows are counted once per ``(file_name, row_in_file)``; the arrival time
    comes from the file catalogue, joined by file name (Spark broadcasts the
    catalogue when its measured size allows).
    """
    rows = keep_one_per(load(spark, data_dir, "price_rows").select(*RECORD_KEY, "priced_at"))
    arrived = load(spark, data_dir, "feed_files").select("file_name", "arrived_at")
    dated = rows.join(arrived, "file_name")
    late = F.col("priced_at") < F.col("arrived_at") - F.expr("INTERVAL 1 DAY")
    return dated.groupBy(F.to_date("arrived_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
    )


def seconds_between(earlier: str, later: str) -> Column:
    """Whole seconds between two zone-free times, whatever clock changes the session's time zone has."""
    of_day = lambda c: F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    days = F.datediff(F.col(later).cast("date"), F.col(earlier).cast("date"))
    return days.cast("long") * 86400 + of_day(later) - of_day(earlier)


def sender_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: delivered price rows, those priced more than a day before arrival, and the longest delay.

    The delay is the time from pricing to the file's arrival, in hours (whole
    seconds); rows are counted once per ``(file_name, row_in_file)``. A sender
    holding many of the rows sends one partial row per task to the shuffle.
    """
    rows = keep_one_per(load(spark, data_dir, "price_rows").select(*RECORD_KEY, "priced_at"))
    arrived = load(spark, data_dir, "feed_files").select("file_name", "sender", "arrived_at")
    dated = rows.join(arrived, "file_name")
    late = F.col("priced_at") < F.col("arrived_at") - F.expr("INTERVAL 1 DAY")
    delay = seconds_between("priced_at", "arrived_at")
    return dated.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        (F.max(delay) / 3600.0).alias("max_delay_hours"),
    )
