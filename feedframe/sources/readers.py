"""Reading stored tables: by path extension, by format name, or with caller options.

All readers are lazy ``spark.read`` calls, so filters and column choices made
later reach the scan. Paths may be local, ``hdfs://`` or any Hadoop file
system; a scheme-less path is resolved against ``base_uri`` when one is given
and the session's default file system is never changed.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedframe.functions.formats import (
    JSON_LAYOUTS,
    format_from_name,
    format_from_path,
    is_one_json_value,
)
from feedframe.functions.paths import resolve
from feedframe.sinks.writers import NULL_MARKER, unescape_null_marker

# CSV files carry a header line; column types are inferred unless a schema is given.
CSV_PRESET = {"header": "true", "inferSchema": "true"}


def read_source(
    spark: SparkSession,
    format: str,
    path: str | list[str],
    options: Mapping[str, str] | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Any Spark data source with exactly the caller's options; no presets, no format list."""
    reader = spark.read.format(format).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def files_by_json_layout(spark: SparkSession, path: str | list[str], options: Mapping[str, str] | None = None) -> dict[str, list[str]]:
    """The JSON files under ``path`` by layout, as paths that can be read again.

    A file that is one JSON value as a whole is a ``document``; any other has one record per line (``lines``). When
    the first line is a whole value and more lines follow, the file can't be a document, so only the others are read
    as a whole. Files without text are left out. The driver holds a row per file, as it does to plan any scan.
    """
    reader = spark.read.options(**dict(options or {}))
    blank = F.lit(" \t\r\n\ufeff")
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("place"),
        F.btrim("value", blank).alias("line"),
    ).where("line <> ''")
    first = F.min_by(F.when(F.col("place").isNotNull(), is_one_json_value("line")), "place")
    files = lines.groupBy("file").agg(((F.count("*") > 1) & F.coalesce(first, F.lit(False))).alias("by_line")).orderBy("file").collect()
    found = {"lines": [_as_path(r.file) for r in files if r.by_line], "document": []}
    if rest := [_as_path(r.file) for r in files if not r.by_line]:
        whole = reader.text(rest, wholetext=True).select(F.col("_metadata.file_path").alias("file"), is_one_json_value(F.btrim("value", blank)).alias("one"))
        for row in whole.orderBy("file").collect():
            found["document" if row.one else "lines"].append(_as_path(row.file))
    return {layout: names for layout, names in found.items() if names}


def _as_path(file: str) -> str:
    """The path of a file given by its URI, with the characters escaped that would make it a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file))


def _read_json_by_file(spark: SparkSession, path: str, options: Mapping[str, str], schema: StructType | str | None) -> DataFrame:
    """All records of a folder whose JSON files may differ in layout."""
    files = files_by_json_layout(spark, path, options)
    if len(files) < 2:  # one layout: the path itself also keeps its partition columns
        layout = next(iter(files), "lines")
        return read_source(spark, "json", path, {"multiLine": str(layout == "document").lower(), **options}, schema)
    base = {} if any(c in path for c in "*?[{") else {"basePath": path}
    parts = [read_source(spark, "json", names, {"multiLine": str(layout == "document").lower(), **base, **options}, schema) for layout, names in files.items()]
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def read_table(
    spark: SparkSession,
    path: str,
    format: str | None = None,
    *,
    sep: str = ",",
    schema: StructType | str | None = None,
    json_layout: str | None = "auto",
    options: Mapping[str, str] | None = None,
    base_uri: str | None = None,
) -> DataFrame:
    """Load a CSV, JSON or Parquet table.

    The format is ``format`` (any case) or, when omitted, the path's extension;
    any other raises :class:`~feedframe.functions.formats.UnsupportedFormatError`
    naming the supported formats. CSV is read with a header and inferred types
    unless ``schema`` is given. JSON is read per ``json_layout``: ``document``
    (one value per file, an array giving one row per element), ``lines`` (one
    record per line) or ``auto`` (decided for each file).
    """
    path = resolve(path, base_uri)
    fmt = format_from_path(path) if format is None else format_from_name(format)
    opts: dict[str, str] = {}
    if fmt == "csv":
        opts.update(CSV_PRESET)
        opts["sep"] = sep
        if schema is not None:
            opts.pop("inferSchema")
    elif fmt == "json":
        layout = json_layout or "auto"
        if layout == "auto":
            return _read_json_by_file(spark, path, dict(options or {}), schema)
        if layout not in JSON_LAYOUTS:
            raise ValueError(f"json_layout must be one of auto, {', '.join(JSON_LAYOUTS)}: {json_layout!r}")
        opts["multiLine"] = "true" if layout == "document" else "false"
    opts.update(options or {})
    df = read_source(spark, fmt, path, opts, schema)
    return unescape_null_marker(df) if fmt == "csv" and opts.get("nullValue") == NULL_MARKER else df


def read_by_format(
    spark: SparkSession,
    path: str,
    format_name: str | None,
    *,
    options: Mapping[str, str] | None = None,
    schema: StructType | str | None = None,
    base_uri: str | None = None,
) -> DataFrame:
    """Load by a declared format name, ignoring case; JSON is read as one record per line."""
    return read_table(
        spark,
        path,
        format_from_name(format_name),
        json_layout="lines",
        options=options,
        schema=schema,
        base_uri=base_uri,
    )
