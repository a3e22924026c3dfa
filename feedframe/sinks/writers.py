"""Writing tables as folders of CSV, JSON Lines or Parquet part files.

Every task writes its own part file and Spark's commit protocol publishes them
together, so a rerun in ``overwrite`` mode always leaves one complete output.
The format and the save mode are checked before anything is written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from feedframe.functions.formats import format_from_name
from feedframe.functions.paths import resolve

# Save modes: replace, add to, skip if present, or fail if present.
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

# CSV output always has a header line and commas, whatever the input used.
CSV_WRITE_PRESET = {"header": "true", "sep": ","}

# Options that make CSV round-trip exactly when used on both sides: doubled
# quotes, a NULL marker distinct from the empty string, no trimming, and
# timestamps with microseconds.
NULL_MARKER = "\\N"
CSV_EXACT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Extra options for reading a file written with CSV_EXACT_OPTIONS.
CSV_EXACT_READ_OPTIONS = {**CSV_EXACT_OPTIONS, "multiLine": "true"}


def escape_null_marker(df: DataFrame) -> DataFrame:
    """Texts that look like the NULL marker, with one more backslash before them."""
    return _each_text(df, lambda c: F.when(c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))


def unescape_null_marker(df: DataFrame) -> DataFrame:
    """Undo :func:`escape_null_marker` after reading."""
    return _each_text(df, lambda c: F.when(c.rlike(r"\A\\{2,}N\z"), F.substr(c, F.lit(2))).otherwise(c))


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, StringType)})


class UnsupportedColumnError(TypeError):
    """Raised when a column type cannot be stored in the chosen format."""


def _nested(t: DataType) -> bool:
    return isinstance(t, (ArrayType, MapType, StructType))


def check_writable(df: DataFrame, fmt: str) -> None:
    """Raise before writing when CSV is asked to store list, map or struct columns."""
    if fmt == "csv":
        bad = [f.name for f in df.schema.fields if _nested(f.dataType)]
        if bad:
            raise UnsupportedColumnError(
                f"CSV cannot store the nested columns {', '.join(bad)}; write JSON or Parquet instead"
            )


def check_mode(mode: str) -> str:
    m = mode.lower()
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}: use one of {', '.join(SAVE_MODES)}")
    return m


def write_table(
    df: DataFrame,
    path: str,
    format: str = "csv",
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
    *,
    base_uri: str | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` under ``path`` and return the resolved path.

    ``format`` is ``csv``, ``json`` or ``parquet`` in any case; any other name
    raises before anything is written, naming the three. CSV gets a header and
    commas; JSON is written one record per line with NULL fields left out.
    When NULL is written as ``\\N``, a text ``\\N`` gets one more backslash,
    which ``read_table`` takes off again under the same option.
    """
    fmt = format_from_name(format)
    m = check_mode(mode)
    check_writable(df, fmt)
    target = resolve(path, base_uri)
    opts = dict(CSV_WRITE_PRESET) if fmt == "csv" else {}
    opts.update(options or {})
    if fmt == "csv" and opts.get("nullValue") == NULL_MARKER:
        df = escape_null_marker(df)
    writer = df.write.format(fmt).mode(m).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target
