"""The batch job: read one table, apply one step, write one table.

``run_job`` is the command-line job as a function: source and destination
paths, an optional named or callable transformation, the input separator, the
output format and an optional base URI for scheme-less paths. Everything that
can be refused is refused first: an unknown output format, a destination that
would overwrite the source, and CSV output of nested columns all fail before a
single row is read or a file deleted. The plan itself is one lazy DataFrame
that Spark optimises end to end: the Parquet scan reads only the columns the
step uses, and an aggregate shuffles only partial sums.
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedframe.functions.formats import format_from_name, format_from_path
from feedframe.functions.paths import check_destination, default_file_system, resolve
from feedframe.operators.aggregates import KEY, VALUE
from feedframe.operators.transforms import Transform, apply_transform
from feedframe.operators.ordering import number_stored_rows, sort_by
from feedframe.sinks.writers import CSV_EXACT_OPTIONS, CSV_EXACT_READ_OPTIONS, write_table
from feedframe.sources.readers import read_table

# Output format when none is configured.
DEFAULT_OUTPUT_FORMAT = "csv"

# Destination of the command-line job when none is given.
DEFAULT_DESTINATION = "./default/output-writer"

# Reading and writing CSV as text, cell for cell, for copies between file systems.
_CSV_COPY_READ = {"header": "true", "inferSchema": "false", "multiLine": "true", "escape": '"'}
_CSV_COPY_WRITE = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def run_job(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    transform: str | Transform | None = None,
    output_format: str = DEFAULT_OUTPUT_FORMAT,
    sep: str = ",",
    input_format: str | None = None,
    json_layout: str | None = "auto",
    base_uri: str | None = None,
    read_options: Mapping[str, str] | None = None,
    write_options: Mapping[str, str] | None = None,
    key: str = KEY,
    value: str = VALUE,
) -> str:
    """Run one job and return the destination it wrote, replacing any earlier output."""
    out_fmt = format_from_name(output_format)
    src = resolve(source, base_uri)
    dst = resolve(destination, base_uri)
    check_destination(src, dst, default_file_system(spark))
    if input_format is None:
        format_from_path(src)
    df = read_table(spark, src, input_format, sep=sep, json_layout=json_layout, options=read_options)
    result = apply_transform(df, transform, key=key, value=value)
    return write_table(result, dst, out_fmt, "overwrite", job_write_options(out_fmt, write_options))


def job_write_options(fmt: str, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Job CSV keeps text exact (no trimming, NULL apart from empty, microseconds)."""
    opts = dict(CSV_EXACT_OPTIONS) if format_from_name(fmt) == "csv" else {}
    opts.update(options or {})
    return opts


def sorted_export(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    value: str = VALUE,
    tie_break: tuple[str, ...] = (),
    output_format: str = DEFAULT_OUTPUT_FORMAT,
    base_uri: str | None = None,
    write_options: Mapping[str, str] | None = None,
    position: str = "position",
) -> DataFrame:
    """The sort job: write the table ordered by ``value`` as several ordered part files.

    Returns the written rows with ``position``, each row's 1-based place when
    part files are taken in name order and rows in file order. The rows are
    written once and numbered from the stored files.
    """
    src, dst = resolve(source, base_uri), resolve(destination, base_uri)
    check_destination(src, dst, default_file_system(spark))
    return sorted_frame_export(
        read_table(spark, src), dst, value=value, tie_break=tie_break, output_format=output_format, write_options=write_options, position=position
    )


def sorted_frame_export(
    df: DataFrame,
    destination: str,
    *,
    value: str = VALUE,
    tie_break: tuple[str, ...] = (),
    output_format: str = DEFAULT_OUTPUT_FORMAT,
    write_options: Mapping[str, str] | None = None,
    position: str = "position",
) -> DataFrame:
    """:func:`sorted_export` for a table already loaded as a DataFrame."""
    spark, out_fmt = df.sparkSession, format_from_name(output_format)
    options = job_write_options(out_fmt, write_options)
    # Part i is written from partition i of the range-partitioned sort.
    write_table(sort_by(df, value, tie_break), destination, out_fmt, "overwrite", options)
    if out_fmt == "parquet":
        return number_stored_rows(spark.read.parquet(destination), position)
    # Read a file at a time, as quoted cells may hold line breaks.
    stored = job_output(spark, destination, out_fmt, schema=df.schema, options={**options, "multiLine": str(out_fmt == "csv").lower()})
    return number_stored_rows(stored, position, whole_files=True)


def job_output(
    spark: SparkSession,
    path: str,
    output_format: str = DEFAULT_OUTPUT_FORMAT,
    *,
    schema=None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read back what :func:`run_job` wrote, with its header for CSV."""
    fmt = format_from_name(output_format)
    opts = dict(CSV_EXACT_READ_OPTIONS) if fmt == "csv" else {}
    opts.update(options or {})
    return read_table(spark, path, fmt, schema=schema, json_layout="lines", options=opts)


def copy_dataset(
    spark: SparkSession,
    source: str,
    destination: str,
    format: str | None = None,
    *,
    source_options: Mapping[str, str] | None = None,
    destination_options: Mapping[str, str] | None = None,
    mode: str = "overwrite",
) -> str:
    """Copy a stored table to another place or file system as a Spark job.

    Rows, columns and format are kept; file names and byte layout are not.
    CSV is copied as text without type inference (``007`` stays ``007``) and
    without trimming; a quoted empty cell is copied as an empty field. JSON
    is read in its detected layout and written one record per line. The
    source is never written, and a destination above it is refused.
    """
    check_destination(source, destination, default_file_system(spark))
    fmt = format_from_path(source) if format is None else format_from_name(format)
    read_opts: dict[str, str] = dict(_CSV_COPY_READ) if fmt == "csv" else {}
    write_opts: dict[str, str] = dict(_CSV_COPY_WRITE) if fmt == "csv" else {}
    read_opts.update(source_options or {})
    write_opts.update(destination_options or {})
    if fmt == "json":
        df = read_table(spark, source, fmt, json_layout="auto", options=read_opts)
    else:
        df = spark.read.format(fmt).options(**read_opts).load(source)
    return write_table(df, destination, fmt, mode, write_opts)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m feedframe.plans.jobs SRC DST [--sep ;] [--transform sum] ...``"""
    p = argparse.ArgumentParser(description="Read a table, apply one transformation, write it.")
    p.add_argument("source")
    p.add_argument("destination", nargs="?", default=DEFAULT_DESTINATION)
    p.add_argument("--sep", default=",")
    p.add_argument("--transform", default="")
    p.add_argument("--output-format", default=DEFAULT_OUTPUT_FORMAT)
    p.add_argument("--input-format", default=None)
    p.add_argument("--base-uri", default=None)
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("feedframe-job").getOrCreate()
    run_job(
        spark,
        args.source,
        args.destination,
        transform=args.transform,
        output_format=args.output_format,
        sep=args.sep,
        input_format=args.input_format,
        base_uri=args.base_uri,
    )


if __name__ == "__main__":
    main()
