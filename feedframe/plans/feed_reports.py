"""Reports and loads over the catalogue of delivered files.

Each function takes a session and the folder holding the tables
``feed_files``, ``csv_lines``, ``json_docs`` and ``price_rows`` and returns a
lazy DataFrame; the loads also write their clean and quarantine tables.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.functions.formats import format_from_name_col, format_from_path_col, json_layout_col
from feedframe.functions.paths import refused_col
from feedframe.functions.text import canonical_text, decimal_from_text, whole_from_text
from feedframe.operators.aggregates import total_and_count_by
from feedframe.operators.dedup import BLOCK_KEY, RECORD_KEY, copies_per, in_blocks
from feedframe.plans.feeds import (
    KIND,
    REQUIRED_COLUMNS,
    all_formats,
    csv_cells,
    csv_records,
    json_records,
    parquet_records,
    write_with_quarantine,
)
from feedframe.plans.tables import load
from feedframe.workspace import new_folder
from feedframe.sinks.writers import write_table
from feedframe.sources.delimited import column_index, header_lines, header_split
from feedframe.sources.json_text import read_json_docs

log = logging.getLogger(__name__)

# --- choosing readers -------------------------------------------------------


# Reference SQL (DuckDB, tables as views under their names) stating what each report returns.

FORMAT_BY_EXTENSION_SQL = r"""
WITH p AS (
  SELECT file_name,
         lower(regexp_extract(regexp_replace(regexp_replace(file_name, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', ''),
                                             '/+$', ''), '\.([^.]*)$', 1)) AS ext
  FROM feed_files
)
SELECT file_name, CASE WHEN ext IN ('csv', 'json', 'parquet') THEN ext END AS detected_format FROM p
"""

FORMAT_BY_DECLARED_NAME_SQL = """
SELECT file_name,
       CASE WHEN lower(declared_format) IN ('csv', 'json', 'parquet') THEN lower(declared_format) END AS reader
FROM feed_files
"""

JSON_LAYOUT_SQL = r"""
WITH f AS (SELECT file_name, trim(regexp_extract(body, '^\s*([^\n]*)', 1), ' ' || chr(9) || chr(13) || chr(10)) AS first
           FROM json_docs)
SELECT file_name,
       CASE WHEN starts_with(first, '{') AND ends_with(first, '}') AND json_valid(first)
            THEN 'lines' ELSE 'document' END AS layout
FROM f
"""

HEADER_CHECK_SQL = r"""
WITH h AS (
  SELECT l.file_name,
         string_split(regexp_replace(regexp_replace(l.line, '\r$', ''), '^' || chr(65279), ''),
                      coalesce(f.sep, ',')) AS header
  FROM csv_lines l LEFT JOIN feed_files f USING (file_name)
  WHERE l.line_no = 1
)
SELECT file_name, header,
       list_filter(['group_key', 'prix'], lambda c: NOT list_contains(list_transform(header, lambda n: lower(n)), c))
         AS missing
FROM h
"""

FORMAT_AGREEMENT_SQL = r"""
WITH content AS (
  SELECT file_name, min(kind) AS by_content FROM (
    SELECT DISTINCT file_name, 'csv' AS kind FROM csv_lines
    UNION ALL SELECT file_name, 'json' FROM json_docs
    UNION ALL SELECT DISTINCT file_name, 'parquet' FROM price_rows
  ) GROUP BY file_name
),
ext AS (
  SELECT file_name, declared_format,
         lower(regexp_extract(regexp_replace(regexp_replace(file_name, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', ''),
                                             '/+$', ''), '\.([^.]*)$', 1)) AS e
  FROM feed_files
),
f AS (
  SELECT file_name,
         CASE WHEN e IN ('csv', 'json', 'parquet') THEN e END AS by_extension,
         CASE WHEN lower(declared_format) IN ('csv', 'json', 'parquet') THEN lower(declared_format) END AS by_declared
  FROM ext
)
SELECT f.file_name, by_extension, by_declared, by_content,
       coalesce(by_extension = by_declared AND by_declared = by_content, false) AS agree
FROM f LEFT JOIN content USING (file_name)
"""

DESTINATION_CHECK_SQL = """
WITH d AS (SELECT file_name, regexp_replace(file_name, '/[^/]*$', '') AS folder FROM feed_files)
SELECT file_name, file_name AS destination, true AS refused FROM d
UNION ALL SELECT file_name, folder, true FROM d
UNION ALL SELECT file_name, folder || 'x', false FROM d
"""


def scan_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reader each delivered file's extension selects; NULL where it is refused."""
    files = load(spark, data_dir, "feed_files")
    return files.select("file_name", format_from_path_col("file_name").alias("detected_format"))


def scan_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reader each file's declared format selects, ignoring case; NULL where refused."""
    files = load(spark, data_dir, "feed_files")
    return files.select("file_name", format_from_name_col("declared_format").alias("reader"))


def json_layout_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each JSON file: ``lines`` or ``document``, from its first non-blank line."""
    docs = load(spark, data_dir, "json_docs")
    return docs.select("file_name", json_layout_col("body").alias("layout"))


def csv_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delimited file's header names and the required columns it lacks."""
    lines = load(spark, data_dir, "csv_lines")
    files = load(spark, data_dir, "feed_files").select("file_name", "sep")
    heads = header_lines(lines).join(files, "file_name", "left")
    sep = F.coalesce(F.col("sep"), F.lit(","))
    names = F.split(F.col("header_text"), F.concat(F.lit(r"\Q"), sep, F.lit(r"\E")), -1)
    lowered = F.transform(names, lambda x: F.lower(x))
    missing = F.filter(
        F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), lambda c: ~F.array_contains(lowered, c)
    )
    return heads.select("file_name", names.alias("header"), missing.alias("missing"))


def format_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: format by extension, by declaration and by content, and whether all agree."""
    files = load(spark, data_dir, "feed_files")
    content = (
        load(spark, data_dir, "csv_lines").select("file_name").distinct().withColumn("c", F.lit("csv"))
        .unionByName(load(spark, data_dir, "json_docs").select("file_name").withColumn("c", F.lit("json")))
        .unionByName(
            load(spark, data_dir, "price_rows").select("file_name").distinct().withColumn("c", F.lit("parquet"))
        )
    )
    by_content = content.groupBy("file_name").agg(F.min("c").alias("by_content"))
    out = files.select(
        "file_name",
        format_from_path_col("file_name").alias("by_extension"),
        format_from_name_col("declared_format").alias("by_declared"),
    ).join(by_content, "file_name", "left")
    agree = F.coalesce(
        (F.col("by_extension") == F.col("by_declared")) & (F.col("by_declared") == F.col("by_content")),
        F.lit(False),
    )
    return out.select("file_name", "by_extension", "by_declared", "by_content", agree.alias("agree"))


def destination_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file as a job source: is it, its folder, or a look-alike folder a safe destination?"""
    files = load(spark, data_dir, "feed_files").select("file_name")
    folder = F.regexp_replace("file_name", "/[^/]*$", "")
    dests = files.select(
        "file_name",
        F.explode(F.array(F.col("file_name"), folder, F.concat(folder, F.lit("x")))).alias("destination"),
    )
    return dests.select("file_name", "destination", refused_col("file_name", "destination").alias("refused"))


# --- delimited files --------------------------------------------------------


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the comma-separated files; prix kept as the cell's text."""
    lines = load(spark, data_dir, "csv_lines")
    files = load(spark, data_dir, "feed_files")
    c = csv_cells(lines, files, comma_only=True)
    return c.select(
        "file_name",
        "record_no",
        whole_from_text("field1_text").alias("field1"),
        "group_key",
        F.when(F.col("prix_text") != "", F.col("prix_text")).alias("prix"),
    )


def scan_csv_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every delimited file, each read with its own separator; prix as DOUBLE."""
    recs = csv_records(load(spark, data_dir, "csv_lines"), load(spark, data_dir, "feed_files"))
    return recs.drop("problem")


def dirty_measure_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total prix of each comma-separated file; text cells that are not numbers count as NULL.

    Files without a prix column are missing-column errors and have no row;
    :func:`missing_prix_files` lists them.
    """
    lines = load(spark, data_dir, "csv_lines")
    files = load(spark, data_dir, "feed_files")
    c = csv_cells(lines, files, comma_only=True)
    with_prix = _comma_headers(lines, files).where(F.col("has_prix")).select("file_name")
    totals = c.groupBy("file_name").agg(F.sum(decimal_from_text("prix_text")).alias("somme_prix"))
    return with_prix.join(totals, "file_name", "left").select("file_name", "somme_prix")


def _comma_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    comma = files.where(F.coalesce(F.col("sep"), F.lit(",")) == ",").select("file_name", "sep")
    heads = header_split(lines.join(comma.select("file_name"), "file_name", "left_semi"), comma)
    return heads.select("file_name", (column_index("names", "prix") > 0).alias("has_prix"))


def missing_prix_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated files whose header has no prix column, with the error a job raises."""
    heads = _comma_headers(load(spark, data_dir, "csv_lines"), load(spark, data_dir, "feed_files"))
    return heads.where(~F.col("has_prix")).select(
        "file_name", F.lit("missing column: prix").alias("error")
    )


def _load_with_quarantine(spark: SparkSession, records: DataFrame, name: str) -> DataFrame:
    """Write clean records and quarantine in one pass; return all of them as stored."""
    root = new_folder(spark, name)
    write_with_quarantine(records, root)
    return spark.read.parquet(root).drop(KIND)


def csv_feed_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delimited file into a clean Parquet table and a quarantine; return both, marked."""
    recs = csv_records(load(spark, data_dir, "csv_lines"), load(spark, data_dir, "feed_files"))
    return _load_with_quarantine(spark, recs, "csv-feed")


def json_feed_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every JSON file into a clean Parquet table and a quarantine; return both, marked."""
    recs = json_records(load(spark, data_dir, "json_docs"), load(spark, data_dir, "feed_files"))
    return _load_with_quarantine(spark, recs, "json-feed")


# --- JSON files -------------------------------------------------------------


def _json_records_of_layout(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    recs = read_json_docs(load(spark, data_dir, "json_docs"), load(spark, data_dir, "feed_files"))
    return recs.where(F.col("layout") == layout)


def scan_json_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of JSON document files: one per array element, or the lone object."""
    recs = _json_records_of_layout(spark, data_dir, "document")
    return recs.select("file_name", "record_no", "field1", "group_key", "prix", "meta")


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of JSON Lines files, one per non-blank line; unparsable lines kept as corrupt."""
    recs = _json_records_of_layout(spark, data_dir, "lines")
    return recs.select(
        "file_name",
        F.col("record_no").alias("line_no"),
        "field1",
        "group_key",
        "prix",
        "meta",
        "corrupt_record",
    )


# --- all formats ------------------------------------------------------------


def _all_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_formats(
        load(spark, data_dir, "csv_lines"),
        load(spark, data_dir, "json_docs"),
        load(spark, data_dir, "price_rows"),
        load(spark, data_dir, "feed_files"),
    )


def feed_ingest_all_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean table of all price records of every format, written and read back."""
    out = new_folder(spark, "feed-all-formats")
    write_table(_all_formats(spark, data_dir), out, "parquet")
    return spark.read.parquet(out)


def feed_group_totals_all_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group over all formats: total price and number of records."""
    return total_and_count_by(_all_formats(spark, data_dir), "group_key", "prix", "somme_prix", "n_records")


def group_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group over all formats: lowest, highest and median price, to spot outlier quotes.

    The median comes from a sketch whose rank error is at most a ten-thousandth of the group's prices, so a hot group
    never has to fit in one task. A group without prices has NULL in all three columns.
    """
    prices = _all_formats(spark, data_dir).groupBy("group_key")
    # Sketches can't be merged with NaN in them; it stands above all prices, as infinity does.
    top = F.lit(float("inf"))
    median = F.percentile_approx(F.when(F.isnan("prix"), top).otherwise(F.col("prix")), 0.5, 10_000)
    median = F.when((median == top) & (F.count_if(F.col("prix") == top) == 0), F.lit(float("nan"))).otherwise(median)
    return prices.agg(F.min("prix").alias("min_prix"), F.max("prix").alias("max_prix"), median.alias("mediane_approx"))


def feed_problem_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file and problem kind, the number of quarantined records.

    Covers delimited files (missing_column, cell_count, bad_prix) and JSON files
    (corrupt, bad_prix); files without problems have no row.
    """
    files = load(spark, data_dir, "feed_files")
    problems = (
        csv_records(load(spark, data_dir, "csv_lines"), files)
        .select("file_name", "problem", F.lit("csv").alias("source_format"))
        .unionByName(
            json_records(load(spark, data_dir, "json_docs"), files).select(
                "file_name", "problem", F.lit("json").alias("source_format")
            )
        )
        .where(F.col("problem").isNotNull())
    )
    return problems.groupBy("source_format", "file_name", "problem").agg(
        F.count(F.lit(1)).alias("n_records")
    )


def sender_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and group over all delivered formats: total price and number of records.

    Partial sums are taken before the shuffle, so a sender or group holding a
    large share of the records sends one partial row per task.
    """
    senders = load(spark, data_dir, "feed_files").select("file_name", "sender")
    records = _all_formats(spark, data_dir).join(senders, "file_name", "left")
    return total_and_count_by(records, ["sender", "group_key"], "prix", "somme_prix", "n_records")


def sender_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender's mean price per group beside the mean of all other senders, to find prices in a wrong unit.

    The others' mean adds up the sums of the senders before and after, so a sender's own prices never touch it, not
    even NaN. A group's prices are summed per sender first; only those sums meet.
    """
    senders = load(spark, data_dir, "feed_files").select("file_name", "sender")
    priced = _all_formats(spark, data_dir).where("prix IS NOT NULL").join(senders, "file_name", "left")
    sums = priced.groupBy("sender", "group_key").agg(F.count("*").alias("n_prix"), F.sum("prix").alias("total"))
    group = Window.partitionBy("group_key").rowsBetween(Window.unboundedPreceding, -1)
    before, after = group.orderBy(F.asc_nulls_first("sender")), group.orderBy(F.desc_nulls_last("sender"))
    others = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)) + F.coalesce(F.sum(c).over(after), F.lit(0))
    rows = sums.withColumns({"n_autres": others("n_prix"), "total_autres": others("total")})
    return rows.select(
        "sender", "group_key", "n_prix", (F.col("total") / F.col("n_prix")).alias("moyenne_prix"),
        "n_autres", F.when(F.col("n_autres") > 0, F.col("total_autres") / F.col("n_autres")).alias("moyenne_autres"),
    )


def group_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keys that differ only in case, outer white space or Unicode form, since they split a group's totals.

    Only the distinct keys are brought into their canonical form, which Spark has no function for.
    """
    keys = _all_formats(spark, data_dir).where("group_key IS NOT NULL").groupBy("group_key").agg(F.count("*").alias("n_records"))
    forms = keys.select("group_key", canonical_text("group_key").alias("canonical_key"), "n_records")
    alike = F.count("*").over(Window.partitionBy("canonical_key"))
    return forms.withColumn("alike", alike).where("alike > 1").drop("alike")


def load_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all formats, then show file by file that every delivered record is in the clean table or in quarantine.

    What was loaded and quarantined is counted in the written tables; what was delivered, in the files themselves. The
    number of files whose counts don't add up is logged.
    """
    lines, docs, rows, files = (load(spark, data_dir, t) for t in ("csv_lines", "json_docs", "price_rows", "feed_files"))
    parsed = csv_records(lines, files).unionByName(json_records(docs, files))
    everything = parsed.unionByName(parquet_records(rows, by_block=True).withColumn("problem", F.lit(None).cast("string")))
    root = new_folder(spark, "reconciled-feed")
    write_with_quarantine(everything, root)
    stored = spark.read.schema(everything.withColumn(KIND, F.lit("")).schema).parquet(root)

    names = ("n_delivered", "n_repeats", "n_quarantined", "n_loaded")

    def counted(df: DataFrame, **counts) -> DataFrame:
        by_file = df.groupBy("file_name").agg(*(c.alias(name) for name, c in counts.items())) if counts else df.distinct()
        return by_file.select("file_name", *(F.col(n) if n in counts else F.lit(0).cast("bigint").alias(n) for n in names))

    one = F.count(F.lit(1))
    copies = copies_per(in_blocks(rows.select(*RECORD_KEY)), BLOCK_KEY, dealt=True)
    parts = [
        counted(parsed, n_delivered=one),
        counted(copies, n_delivered=F.sum("n_copies"), n_repeats=F.sum("n_copies") - F.count("row_in_file")),
        counted(stored, n_loaded=F.count_if(F.col(KIND) == "clean"), n_quarantined=F.count_if(F.col(KIND) == "quarantine")),
        *(counted(df.select("file_name")) for df in (files, lines, docs)),  # files without a record have a row too
    ]
    report = reduce(DataFrame.unionByName, parts).groupBy("file_name").agg(*(F.sum(n).alias(n) for n in names))
    known = files.select("file_name", F.lit(True).alias("listed")).distinct()
    report = report.join(known, "file_name", "left").select("file_name", F.coalesce("listed", F.lit(False)).alias("listed"), *names)
    table = new_folder(spark, "reconciliation")
    write_table(report, table, "parquet")
    report = spark.read.parquet(table)
    log.info("%d files have records that are neither loaded nor quarantined", report.where("n_delivered <> n_repeats + n_quarantined + n_loaded").count())
    return report
