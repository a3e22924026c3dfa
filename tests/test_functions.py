"""Column rules: numbers in text cells, format choice, JSON layout, path guard."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedframe.functions.formats import (
    UnsupportedFormatError,
    extension_of,
    format_from_name,
    format_from_name_col,
    format_from_path,
    format_from_path_col,
    json_layout_col,
    json_layout_of_line,
)
from feedframe.functions.paths import check_destination, is_refused, qualify, resolve, UnsafeDestinationError
from feedframe.functions.text import bad_number_text, decimal_from_text, whole_from_text

CELLS = [
    ("10", 10.0, 10, False),
    (" 12.50 ", 12.5, None, False),
    ("007", 7.0, 7, False),
    ("-3", -3.0, -3, False),
    ("+4.", 4.0, None, False),
    (".5", 0.5, None, False),
    ("1,5", None, None, True),
    ("abc", None, None, True),
    ("12 EUR", None, None, True),
    ("N/A", None, None, True),
    ("1e3", None, None, True),
    ("", None, None, False),
    ("\t", None, None, False),
    (None, None, None, False),
    ("99999999999999999999", 1e20, None, False),
]


def test_numbers_in_text_cells(spark):
    df = spark.createDataFrame([(c,) for c, *_ in CELLS], "cell string")
    got = df.select(
        "cell", decimal_from_text("cell").alias("d"), whole_from_text("cell").alias("w"), bad_number_text("cell").alias("b")
    ).collect()
    assert [(r.cell, r.d, r.w, r.b) for r in got] == CELLS


PATHS = [
    ("incoming/2026-01-01/s/prix-1.csv", "csv"),
    ("X.CSV", "csv"),
    ("dir.parquet/", "parquet"),
    ("dir/*.csv", "csv"),
    ("hdfs://namenode:9000/data/a.Json", "json"),
    ("x.csv.gz", None),
    ("x.tsv", None),
    ("x.jsonl", None),
    ("x.txt", None),
    ("out/", None),
    ("noext", None),
    ("hdfs://nn.host:9000/noext", None),
]


@pytest.mark.parametrize("path,fmt", PATHS)
def test_format_from_path(path, fmt):
    if fmt is None:
        with pytest.raises(UnsupportedFormatError, match="csv, json, parquet"):
            format_from_path(path)
    else:
        assert format_from_path(path) == fmt


def test_format_columns_match_python_rules(spark):
    df = spark.createDataFrame([(p,) for p, _ in PATHS], "p string")
    got = [r[0] for r in df.select(format_from_path_col("p")).collect()]
    assert got == [f for _, f in PATHS]
    names = ["csv", "CSV", "Json", "PARQUET", "avro", "", None, " csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(format_from_name_col("n")).collect()]
    assert got == ["csv", "csv", "json", "parquet", None, None, None, None]
    with pytest.raises(UnsupportedFormatError):
        format_from_name("avro")
    assert extension_of("a.b/c") == "b/c"


BODIES = [
    ('{"a": 1}\n{"a": 2}', "lines"),
    ('\n\n  {"a": 1}  \r\n{"a": 2}', "lines"),
    ('[{"a": 1}, {"a": 2}]', "document"),
    ('[\n  {"a": 1}\n]', "document"),
    ('{\n  "a": 1\n}', "document"),
    ('{"a": ', "document"),
    ('{"a": 1} trailing', "document"),
    ("", "document"),
]


def test_json_layout(spark):
    df = spark.createDataFrame([(b,) for b, _ in BODIES], "b string")
    got = [r[0] for r in df.select(json_layout_col("b")).collect()]
    assert got == [layout for _, layout in BODIES]
    for body, layout in BODIES:
        first = next((line for line in body.split("\n") if line.strip()), "")
        assert json_layout_of_line(first) == layout


def test_resolve_and_guard():
    assert resolve("data/x.csv", "hdfs://nn:9000") == "hdfs://nn:9000/data/x.csv"
    assert resolve("/data/x.csv", "hdfs://nn:9000/") == "hdfs://nn:9000/data/x.csv"
    assert resolve("file:///data/x.csv", "hdfs://nn:9000") == "file:///data/x.csv"
    assert resolve("data/x.csv") == "data/x.csv"
    assert qualify("/a/b/../c/") == "file:///a/c"
    assert is_refused("/data/a/x.csv", "/data/a/x.csv")
    assert is_refused("/data/a/x.csv", "/data/a")
    assert is_refused("/data/a/x.csv", "/data/a/")
    assert is_refused("/data/a/x.csv", "file:///data")
    assert not is_refused("/data/a/x.csv", "/data/ab")
    assert not is_refused("/data/a/x.csv", "/data/a/x.csv.out")
    assert not is_refused("/data/a/x.csv", "hdfs://nn/data/a")
    with pytest.raises(UnsafeDestinationError):
        check_destination(["/data/in.csv"], "/data")


def test_refused_column(spark):
    from feedframe.functions.paths import refused_col

    rows = [("in/a/x.csv", "in/a/x.csv", True), ("in/a/x.csv", "in/a", True), ("in/a/x.csv", "in/ax", False)]
    df = spark.createDataFrame(rows, "s string, d string, want boolean")
    assert all(r.got == r.want for r in df.select(refused_col("s", "d").alias("got"), "want").collect())


def test_day_folder(spark):
    from feedframe.functions.paths import day_folder_col

    df = spark.createDataFrame([("incoming/2026-03-14/s/x.parquet",), ("other/x",), ("incoming/2026-13-01/x",)], "f string")
    got = [r[0] for r in df.select(day_folder_col("f")).collect()]
    assert str(got[0]) == "2026-03-14" and got[1] is None and got[2] is None


def test_trimmed_strips_line_breaks(spark):
    from feedframe.functions.text import trimmed

    df = spark.createDataFrame([(" \t 5 \r\n",)], "c string")
    assert df.select(trimmed("c")).first()[0] == "5"
    assert df.select(F.lit(1)).count() == 1


def test_shared_root_is_the_session_checkpoint_folder(spark):
    from feedframe.workspace import new_folder, shared_root

    root = shared_root(spark)
    assert spark.sparkContext.getCheckpointDir()
    assert new_folder(spark, "x").startswith(root + "/") and new_folder(spark, "x") != new_folder(spark, "x")
