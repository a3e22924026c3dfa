"""Physical plans: pruned scans, one shuffle per aggregate, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from feedframe.operators.aggregates import mean_by, total, total_by
from feedframe.operators.ordering import sort_by
from feedframe.plans.feeds import csv_records, json_records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _rows(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "price_rows.parquet"))


def test_aggregates_read_only_their_columns_and_shuffle_partials(spark, data_root):
    rows = _rows(spark, data_root)
    for df in (total_by(rows), mean_by(rows)):
        plan = _formatted(df)
        assert re.search(r"ReadSchema: struct<group_key:string,prix:double>", plan)
        assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
        assert "Arguments: hashpartitioning(group_key" in plan
        assert "partial_" in plan
    plan = _formatted(total(rows))
    assert "ReadSchema: struct<prix:double>" in plan and "SinglePartition" in plan


def test_sort_is_one_range_shuffle(spark, data_root):
    plan = _formatted(sort_by(_rows(spark, data_root)))
    assert "rangepartitioning(prix" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_feed_parsers_stay_in_the_jvm(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(f"{base}/csv_lines.parquet")
    docs = spark.read.parquet(f"{base}/json_docs.parquet")
    files = spark.read.parquet(f"{base}/feed_files.parquet")
    for df in (csv_records(lines, files), json_records(docs, files)):
        df.collect()
        plan = _formatted(df)
        assert not any(node in plan for node in PYTHON_NODES)
        assert "+- * " in plan or "WholeStageCodegen" in plan


def test_lines_are_shuffled_again_only_for_long_files(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "csv_lines.parquet"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        plan = _formatted(csv_records(lines))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin LeftSemi" not in plan
    assert "GreaterThan(line_no,1048576)" in plan  # long files are looked up in the statistics of the table


def test_price_records_are_dealt_once_and_by_block(spark, data_root):
    from feedframe.plans.feeds import parquet_records

    plan = _formatted(parquet_records(_rows(spark, data_root), by_block=True))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and re.search(r"hashpartitioning\(file_name#\d+, _block", plan)


def test_deduplication_is_a_hash_aggregate(spark, data_root):
    from feedframe.operators.dedup import RECORD_KEY, keep_one_per

    rows = _rows(spark, data_root).select(*RECORD_KEY, "group_key", "prix", "priced_at")
    plan = _formatted(keep_one_per(rows))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_daily_load_uses_one_range_shuffle(spark, data_root):
    from feedframe.plans.daily_load import day_batch

    plan = _formatted(day_batch(_rows(spark, data_root), None))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and "rangepartitioning(load_day" in plan


def _feed(spark, folder, lines=(), docs=()):
    """Write the tables of a few made-up delivered files."""
    files = sorted({r[0] for r in [*lines, *docs]})
    tables = {
        "csv_lines": (list(lines), "file_name string, line_no int, line string"),
        "json_docs": (list(docs), "file_name string, body string"),
        "feed_files": ([(f, None, None) for f in files], "file_name string, sep string, json_layout string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("output_format", ["csv", "json", "parquet"])
def test_delimited_feed_totals_and_files_left_out(spark, scratch, output_format):
    from feedframe.plans.job_reports import csv_feed_group_total_job

    texts = {
        "a.csv": ['"group_key","PRIX"', "A,1.5", '"B,b",2', "A,x"],
        "b.csv": ["prix,group_key", "3,A", "4,"],
        "c.csv": ["price,group_key", "100,A"],
    }
    _feed(spark, scratch, lines=[(f, i, t) for f, ts in texts.items() for i, t in enumerate(ts, 1)])
    got = csv_feed_group_total_job(spark, scratch, f"{scratch}/out", output_format).collect()
    assert {r.group_key: r.somme_prix for r in got} == {"A": 4.5, "B,b": 2.0, None: 4.0}
    left_out = spark.read.parquet(f"{scratch}/out-left-out").collect()
    assert [(r.file_name, r.header, r.missing) for r in left_out] == [("c.csv", ["price", "group_key"], ["prix"])]


@pytest.mark.parametrize("output_format", ["csv", "parquet"])
def test_json_feed_total_keeps_corrupt_text(spark, scratch, output_format):
    from feedframe.plans.job_reports import json_corrupt_lines, json_feed_total_job

    docs = [("a.json", '[{"prix": 1}, {"prix": "7"}, {"prix": 2.5}]'), ("b.json", '{"prix": 4}\n{"prix": 8\n')]
    _feed(spark, scratch, docs=docs)
    assert json_feed_total_job(spark, scratch, f"{scratch}/out", output_format).first().somme_prix == 7.5
    aside = spark.read.parquet(f"{scratch}/out-records/kind=corrupt").select("file_name", "record_no", "text").collect()
    assert aside == json_corrupt_lines(spark, scratch).collect() == [("b.json", 2, '{"prix": 8')]
