"""Path rules shared by jobs: base-URI resolution and the overwrite guard.

Paths are compared as text, by whole segments, after qualification; no file
system is touched, so the checks can run before anything is read or deleted.
"""

from __future__ import annotations

import getpass
import os
import posixpath
import re
from fnmatch import fnmatchcase

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")


class UnsafeDestinationError(ValueError):
    """Raised when a destination would overwrite the job's own source."""


def has_scheme(path: str) -> bool:
    """True for a qualified URI such as ``hdfs://nn/x`` or ``file:///x``."""
    return bool(_SCHEME.match(path))


def resolve(path: str, base_uri: str | None = None) -> str:
    """Resolve a scheme-less path against ``base_uri``; leave qualified URIs alone.

    Nothing global changes: the session's default file system stays what it
    was, so other paths of the same job keep their meaning.
    """
    if base_uri is None or has_scheme(path):
        return path
    return base_uri.rstrip("/") + "/" + path.lstrip("/")


def default_file_system(spark: SparkSession) -> str:
    """The URI of the file system that a path without a scheme belongs to."""
    return spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system its path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def qualify(path: str, default_fs: str = "file:///") -> str:
    """A comparable form of a path: scheme and authority kept or taken from ``default_fs``, dots and slashes normalised."""
    if not has_scheme(path) and not default_fs.lower().startswith("file:"):
        home = "" if path.startswith("/") else f"/user/{getpass.getuser()}/"
        path = default_fs.rstrip("/") + home + path
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*):(//[^/]*)?(.*)$", path)
    if m:
        scheme, authority, rest = m.group(1).lower(), m.group(2) or "//", m.group(3)
    else:
        scheme, authority, rest = "file", "//", os.path.abspath(path)
    rest = posixpath.normpath(rest or "/")
    if rest.startswith("//"):
        rest = "/" + rest.lstrip("/")
    return f"{scheme}:{authority}{rest}"


def is_refused(source: str, destination: str, default_fs: str = "file:///") -> bool:
    """True when writing ``destination`` would replace ``source``, a file it matches, or a folder above it.

    A source may hold wildcards; each of its segments is matched as a pattern. Alternatives in braces can span
    segments, so from a brace on, anything is taken to match.
    """
    source_parts, parts = (qualify(p, default_fs).rstrip("/").split("/") for p in (source, destination))
    for pattern, part in zip(source_parts, parts, strict=False):
        if "{" in pattern:
            return True
        if pattern != part and not fnmatchcase(part, pattern.replace("[^", "[!")):
            return False
    return len(parts) <= len(source_parts)


def check_destination(sources: list[str] | tuple[str, ...] | str, destination: str, default_fs: str = "file:///") -> None:
    """Raise :class:`UnsafeDestinationError` before a job may read or delete anything."""
    for src in [sources] if isinstance(sources, str) else sources:
        if is_refused(src, destination, default_fs):
            raise UnsafeDestinationError(
                f"destination {destination!r} is the source {src!r} or a folder above it; "
                "overwriting it would delete the input"
            )


def refused_col(source: Column | str, destination: Column | str) -> Column:
    """Column form of :func:`is_refused` for relative or same-scheme path columns."""
    s = F.regexp_replace(F.col(source) if isinstance(source, str) else source, "/+$", "")
    d = F.regexp_replace(
        F.col(destination) if isinstance(destination, str) else destination, "/+$", ""
    )
    return (s == d) | s.startswith(F.concat(d, F.lit("/")))


def day_folder_col(file_name: Column | str) -> Column:
    """The DATE named by the ``YYYY-MM-DD`` path segment after ``incoming/``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(
        F.regexp_extract(c, r"(?:^|/)incoming/([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)", 1),
        "yyyy-MM-dd",
    )
