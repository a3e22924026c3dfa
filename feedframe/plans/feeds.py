"""Loading the delivered price files of every format into typed tables.

Senders deliver three kinds of files, catalogued in a file table
(``file_name``, ``declared_format``, ``sep``, ``json_layout``, ...):

* delimited text, given as a table of physical lines;
* JSON, given as one row of text per file, in document or lines layout;
* Parquet price rows, where restarted loads appended some rows twice.

Each loader returns one row per record, marks records that fail validation in
a ``problem`` column instead of dropping them, and leaves the choice between
the clean table and the quarantine to the caller (see :func:`split_problems`).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.text import bad_number_text, decimal_from_text, whole_from_text
from feedframe.operators.dedup import BLOCK_KEY, in_blocks, keep_one_per
from feedframe.sources.delimited import cell_at, read_delimited_lines
from feedframe.sources.json_text import read_json_docs, read_json_folder
from feedframe.sources.text_files import read_lines

log = logging.getLogger(__name__)

# Columns of a loaded price record, in order.
RECORD_COLUMNS = ("file_name", "record_no", "field1", "group_key", "prix")

# Columns the named transformations need in a header.
REQUIRED_COLUMNS = ("group_key", "prix")


def csv_cells(lines: DataFrame, files: DataFrame | None = None, *, comma_only: bool = False) -> DataFrame:
    """Records of delimited files with their raw cells under the needed names.

    Returns ``file_name``, ``record_no``, ``field1_text``, ``group_key``,
    ``prix_text``, ``n_cells``, ``n_names`` and ``has_required`` (the header
    names both ``group_key`` and ``prix``, ignoring case). With ``comma_only``
    only files whose separator is a comma or NULL are read.
    """
    if comma_only and files is not None:
        comma_files = files.where(F.coalesce(F.col("sep"), F.lit(",")) == ",").select("file_name")
        lines = lines.join(comma_files, "file_name", "left_semi")
    recs = read_delimited_lines(lines, files, locate=("field1",) + REQUIRED_COLUMNS)
    return recs.select(
        "file_name",
        "record_no",
        cell_at("cells", "field1_index").alias("field1_text"),
        cell_at("cells", "group_key_index").alias("group_key"),
        cell_at("cells", "prix_index").alias("prix_text"),
        F.size("cells").alias("n_cells"),
        F.size("names").alias("n_names"),
        ((F.col("group_key_index") > 0) & (F.col("prix_index") > 0)).alias("has_required"),
    )


def csv_records_from_files(
    spark: SparkSession,
    paths: str | list[str],
    files: DataFrame | None = None,
    *,
    name: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """:func:`csv_records` for delimited files stored under ``paths``.

    ``name`` turns a file's full path into its catalogue name (the
    ``file_name`` of ``files``, which gives each file's separator).
    """
    return csv_records(read_lines(spark, paths, name=name), files)


def csv_records(lines: DataFrame, files: DataFrame | None = None, *, spelling: bool = False) -> DataFrame:
    """Typed records of every delimited file, with ``problem``; with ``spelling``, ``prix_text`` is the price's cell.

    ``field1`` is the cell as a whole number, ``prix`` the cell as a plain
    decimal (digits, optional sign, dot), both NULL otherwise. ``problem`` is
    the first of ``missing_column`` (header lacks group_key or prix),
    ``cell_count`` (cells differ in number from the header's names) and
    ``bad_prix`` (prix cell neither empty nor a number) that applies, else NULL.
    """
    c = csv_cells(lines, files)
    problem = (
        F.when(~F.col("has_required"), F.lit("missing_column"))
        .when(F.col("n_cells") != F.col("n_names"), F.lit("cell_count"))
        .when(bad_number_text(F.col("prix_text")), F.lit("bad_prix"))
    )
    return c.select(
        "file_name",
        "record_no",
        whole_from_text("field1_text").alias("field1"),
        "group_key",
        decimal_from_text("prix_text").alias("prix"),
        problem.alias("problem"),
        *(["prix_text"] if spelling else []),
    )


def json_records(docs: DataFrame, files: DataFrame | None = None, *, spelling: bool = False) -> DataFrame:
    """Typed records of every JSON file, with ``problem``: ``corrupt`` or ``bad_prix``.

    With ``spelling``, ``prix_text`` is a price given as text, else NULL.
    """
    recs = read_json_docs(docs, files)
    problem = F.when(F.col("corrupt_record").isNotNull(), F.lit("corrupt")).when(
        F.col("bad_prix"), F.lit("bad_prix")
    )
    return recs.select(*RECORD_COLUMNS, problem.alias("problem"), *(["prix_text"] if spelling else []))


def parquet_records(price_rows: DataFrame, *, by_block: bool = False) -> DataFrame:
    """Parquet price rows, one per ``(file_name, row_in_file)``, as records.

    With ``by_block`` they are dealt as in :func:`in_blocks`, which shuffles fewer bytes. They then come in another
    order, so a sum of their prices may round differently.
    """
    rows = price_rows.select("file_name", "row_in_file", "field1", "group_key", "prix")
    rows = keep_one_per(in_blocks(rows), BLOCK_KEY, dealt=True) if by_block else keep_one_per(rows)
    return rows.select(
        "file_name",
        F.col("row_in_file").cast("bigint").alias("record_no"),
        "field1",
        "group_key",
        "prix",
    )


def split_problems(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean records (without ``problem``) and the quarantined ones (with it)."""
    clean = records.where(F.col("problem").isNull()).drop("problem")
    quarantine = records.where(F.col("problem").isNotNull())
    return clean, quarantine


# Partition column separating the clean records from the quarantine in one stored table.
KIND = "kind"


def write_with_quarantine(records: DataFrame, root: str) -> tuple[str, str]:
    """Store clean and quarantined records in one job; return the two table paths.

    The records are parsed once and written partitioned by ``kind``: the
    clean table is ``<root>/kind=clean`` and the quarantine
    ``<root>/kind=quarantine``, each readable as a Parquet table of its own.
    Overwriting makes a rerun after a stop leave each record once.
    """
    kind = F.when(F.col("problem").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    # Static, so that a rerun without problems also removes an earlier quarantine.
    writer = records.withColumn(KIND, kind).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(KIND).parquet(root)
    return f"{root}/{KIND}=clean", f"{root}/{KIND}=quarantine"


def store_json_records(records: DataFrame, root: str) -> DataFrame:
    """Store JSON records in one job, those that do not parse apart with their text; return them as stored.

    ``records`` holds ``corrupt_record``, the text of a record that does not parse, else NULL. The records are the table
    ``<root>/kind=record``, the others ``<root>/kind=corrupt``, and their number is logged.
    """
    kind = F.when(F.col("corrupt_record").isNull(), F.lit("record")).otherwise(F.lit("corrupt"))
    records = records.withColumn(KIND, kind).withColumnRenamed("corrupt_record", "text")
    records.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(KIND).parquet(root)
    kept = records.sparkSession.read.schema(records.schema).parquet(root)
    log.info("%d JSON records do not parse and are kept aside", kept.where("kind = 'corrupt'").count())
    return kept


def load_json_folder(
    spark: SparkSession,
    path: str,
    root: str,
    *,
    name: Callable[[Column], Column] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a folder of JSON files, each in its own layout, into the table ``<root>/kind=record``.

    No catalogue is needed: each file's content decides its layout, so other files never change its rows. Text that is
    no record is kept in ``<root>/kind=corrupt``. Returns every record with ``corrupt``; ``name`` turns a file's full
    path into its ``file_name``.
    """
    records = read_json_folder(spark, path, name=name, options=options)
    kept = store_json_records(records.select(*RECORD_COLUMNS, "corrupt_record"), root)
    return kept.select(*RECORD_COLUMNS, (F.col(KIND) == "corrupt").alias("corrupt"))


def all_formats(
    lines: DataFrame, docs: DataFrame, price_rows: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """One clean table of price records from every format, each record once.

    ``source_format`` names the table that holds the file. NaN and infinities
    from Parquet stay as they are.
    """
    csv_clean, _ = split_problems(csv_records(lines, files))
    json_clean, _ = split_problems(json_records(docs, files))
    tagged = [
        csv_clean.withColumn("source_format", F.lit("csv")),
        json_clean.withColumn("source_format", F.lit("json")),
        parquet_records(price_rows).withColumn("source_format", F.lit("parquet")),
    ]
    out = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
    return out.select("source_format", *RECORD_COLUMNS)
