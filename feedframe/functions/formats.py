"""Choosing a reader: by path extension, by declared format name, by JSON layout.

Every rule exists twice: as a Column expression, so that a whole catalogue of
delivered files is classified in one Spark job, and as a plain Python function
that a job applies to the single path it was given.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three table formats a job reads and writes.
SUPPORTED_FORMATS = ("csv", "json", "parquet")

# The JSON layouts: one document per file, or one record per line.
JSON_LAYOUTS = ("document", "lines")

# Parser options for JSON as its standard defines it.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A leading scheme and authority, such as hdfs://namenode:9000 or file://.
_SCHEME_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*"


class UnsupportedFormatError(ValueError):
    """Raised when a path or a format name selects no supported format."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _supported_message(what: str) -> str:
    return f"{what}: supported formats are {', '.join(SUPPORTED_FORMATS)}"


# --- by extension -----------------------------------------------------------


def extension_of(path: str) -> str:
    """Lower-cased text after the last dot of the whole path, or '' if none.

    The scheme and authority are removed first, and so are trailing slashes,
    so ``hdfs://nn:9000/data/X.CSV`` gives ``csv`` and ``out.parquet/`` gives
    ``parquet``.
    """
    p = re.sub(_SCHEME_AUTHORITY, "", path).rstrip("/")
    return p.rsplit(".", 1)[1].lower() if "." in p else ""


def format_from_path(path: str) -> str:
    """The format a path's extension names; raises for any other extension."""
    ext = extension_of(path)
    if ext not in SUPPORTED_FORMATS:
        raise UnsupportedFormatError(
            _supported_message(f"unsupported extension {ext!r} of {path!r}")
            + "; pass the format explicitly to read it anyway"
        )
    return ext


def format_from_path_col(path: Column | str) -> Column:
    """Column form of :func:`format_from_path`: NULL where it would raise."""
    stripped = F.regexp_replace(F.regexp_replace(_col(path), _SCHEME_AUTHORITY, ""), "/+$", "")
    ext = F.when(
        F.instr(stripped, ".") > 0, F.lower(F.substring_index(stripped, ".", -1))
    )
    return F.when(ext.isin(*SUPPORTED_FORMATS), ext)


# --- by declared name -------------------------------------------------------


def format_from_name(name: str | None) -> str:
    """The supported format a name gives, ignoring case; raises otherwise."""
    fmt = (name or "").lower()
    if fmt not in SUPPORTED_FORMATS:
        raise UnsupportedFormatError(_supported_message(f"unknown format name {name!r}"))
    return fmt


def format_from_name_col(name: Column | str) -> Column:
    """Column form of :func:`format_from_name`: NULL where it would raise."""
    fmt = F.lower(_col(name))
    return F.when(fmt.isin(*SUPPORTED_FORMATS), fmt)


# --- JSON layout ------------------------------------------------------------


def first_nonblank_line(body: Column | str) -> Column:
    """The first line of a text that holds more than white space."""
    return F.regexp_extract(_col(body), r"^\s*([^\n]*)", 1)


def is_one_json_value(text: Column | str) -> Column:
    """True when the whole text is one valid JSON value of any kind.

    Spark's parser stops after the first value. So the text is parsed twice, as the only element of a list and as
    a field of an object: whatever follows a value fits into one of the two at most. Repeated keys are valid.
    """
    t = _col(text)
    listed = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>", STRICT_JSON)
    named = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), "v string", STRICT_JSON)["v"]
    return F.coalesce((F.size(listed) == 1) & (named.isNotNull() | F.get(listed, F.lit(0)).isNull()), F.lit(False))


def is_complete_object(text: Column | str) -> Column:
    """True when the text, on its own, is one complete JSON object."""
    t = F.trim(_col(text), F.lit(" \t\r\n"))
    return F.when(t.startswith("{") & t.endswith("}"), is_one_json_value(t)).otherwise(F.lit(False))


def json_layout_col(body: Column | str) -> Column:
    """``lines`` when the first non-blank line is a complete object, else ``document``."""
    return F.when(is_complete_object(first_nonblank_line(body)), F.lit("lines")).otherwise(
        F.lit("document")
    )


def json_layout_of_line(first_line: str) -> str:
    """Python form of :func:`json_layout_col` for the first non-blank line of one file."""
    import json

    text = first_line.strip()
    if text.startswith("{") and text.endswith("}"):
        try:
            if isinstance(json.loads(text), dict):
                return "lines"
        except ValueError:
            pass
    return "document"
