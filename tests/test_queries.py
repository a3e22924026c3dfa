"""Report and job queries on the small odd tables (nulls, repeats, odd keys).

Each query is checked by a law it must obey or by a brute-force Python
computation over the same stored rows.
"""

from __future__ import annotations

import csv
import inspect
import io
import math
import os
import re

import pytest

from feedframe.plans import feed_reports, job_reports, price_reports


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)


def test_group_totals_add_up_to_the_total(spark, odd):
    groups = job_reports.group_total_job(spark, odd).collect()
    grand = job_reports.price_total_job(spark, odd).collect()[0].somme_prix
    if all(_finite(r.somme_prix) or r.somme_prix is None for r in groups):
        assert sum(r.somme_prix or 0 for r in groups) == pytest.approx(grand, rel=1e-9)
    else:
        assert not _finite(grand)


def test_kept_rows_match_distinct_records(spark, odd):
    rows = spark.read.parquet(f"{odd}/price_rows.parquet")
    distinct = rows.select("file_name", "row_in_file").distinct().count()
    dup = price_reports.duplicate_delivery_group_totals(spark, odd).collect()
    assert sum(r.n_rows for r in dup) == distinct
    per_file = price_reports.per_file_group_totals(spark, odd).collect()
    summed = {}
    for r in per_file:
        if r.somme_prix is not None:
            summed[r.group_key] = summed.get(r.group_key, 0.0) + r.somme_prix
    for r in dup:
        want = r.somme_prix
        got = summed.get(r.group_key)
        if want is None:
            assert got is None
        elif math.isnan(want):
            assert math.isnan(got)
        else:
            assert got == pytest.approx(want, rel=1e-9)


def test_all_formats_hold_each_record_once(spark, odd):
    rows = feed_reports.feed_ingest_all_formats(spark, odd)
    assert rows.count() == rows.select("file_name", "record_no").distinct().count()
    totals = feed_reports.feed_group_totals_all_formats(spark, odd).collect()
    assert sum(r.n_records for r in totals) == rows.count()


def _python_csv_files(spark, odd, comma_only):
    lines = spark.read.parquet(f"{odd}/csv_lines.parquet").collect()
    seps = {r.file_name: r.sep for r in spark.read.parquet(f"{odd}/feed_files.parquet").collect()}
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    out = {}
    for name, numbered in by_file.items():
        sep = seps.get(name) or ","
        if comma_only and sep != ",":
            continue
        text = "\n".join(line[:-1] if line.endswith("\r") else line for _, line in sorted(numbered))
        rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=sep, strict=False)]
        header = [h.lower() for h in rows[0]]
        header[0] = header[0].lstrip("\ufeff")
        out[name] = (header, [r for r in rows[1:] if r != []])
    return out


def _number(cell):
    if cell is None:
        return None
    t = cell.strip(" \t\r\n\f\v")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def test_delimited_scan_against_python(spark, odd):
    files = _python_csv_files(spark, odd, comma_only=False)
    want = {}
    for name, (header, rows) in files.items():
        for no, cells in enumerate(rows, start=1):
            def cell(col):
                if col not in header:
                    return None
                i = header.index(col)
                return cells[i] if i < len(cells) and cells[i] != "" else None

            want[(name, no)] = (cell("group_key"), _number(cell("prix")))
    got = {
        (r.file_name, r.record_no): (r.group_key if r.group_key != "" else None, r.prix)
        for r in feed_reports.scan_csv_delimited(spark, odd).collect()
    }
    assert got == want


def test_dirty_measure_total_against_python(spark, odd):
    files = _python_csv_files(spark, odd, comma_only=True)
    want = {}
    for name, (header, rows) in files.items():
        if "prix" not in header:
            continue
        i = header.index("prix")
        values = [_number(r[i]) for r in rows if i < len(r)]
        values = [v for v in values if v is not None]
        want[name] = sum(values) if values else None
    got = {r.file_name: r.somme_prix for r in feed_reports.dirty_measure_total(spark, odd).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(v, rel=1e-9)


def test_text_sorted_export_orders_by_code_points(spark, odd):
    got = sorted(job_reports.csv_sorted_export_job(spark, odd).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    prix = [r.prix for r in got]
    nulls = sum(p is None for p in prix)
    assert all(p is None for p in prix[:nulls])
    rest = prix[nulls:]
    assert all(a <= b for a, b in zip(rest, rest[1:]))
    assert len(got) == feed_reports.scan_csv(spark, odd).count()


def test_sorted_export_positions(spark, odd):
    got = sorted(job_reports.sorted_export_job(spark, odd).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    assert len(got) == spark.read.parquet(f"{odd}/price_rows.parquet").count()

    def key(p):
        return (0, 0.0) if p is None else (2, 0.0) if math.isnan(p) else (1, p)

    assert all(key(a.prix) <= key(b.prix) for a, b in zip(got, got[1:]))


def test_csv_problems_are_marked_not_dropped(spark, odd):
    recs = feed_reports.csv_feed_to_parquet(spark, odd)
    assert recs.count() == feed_reports.scan_csv_delimited(spark, odd).count()
    problems = {r.problem for r in recs.select("problem").distinct().collect()}
    assert problems <= {None, "missing_column", "cell_count", "bad_prix"}


def test_csv_problems_against_python(spark, odd):
    files = _python_csv_files(spark, odd, comma_only=False)
    want = {}
    for name, (header, rows) in files.items():
        for no, cells in enumerate(rows, start=1):
            if "group_key" not in header or "prix" not in header:
                problem = "missing_column"
            elif len(cells) != len(header):
                problem = "cell_count"
            else:
                cell = cells[header.index("prix")]
                problem = "bad_prix" if cell.strip(" \t\r\n\f\v") and _number(cell) is None else None
            want[(name, no)] = problem
    got = {(r.file_name, r.record_no): r.problem for r in feed_reports.csv_feed_to_parquet(spark, odd).collect()}
    assert got == want


def test_problem_summary_counts_the_quarantine(spark, odd):
    summary = feed_reports.feed_problem_summary(spark, odd).collect()
    csv_bad = feed_reports.csv_feed_to_parquet(spark, odd).where("problem IS NOT NULL").count()
    json_bad = feed_reports.json_feed_to_parquet(spark, odd).where("problem IS NOT NULL").count()
    assert sum(r.n_records for r in summary if r.source_format == "csv") == csv_bad
    assert sum(r.n_records for r in summary if r.source_format == "json") == json_bad


def test_sender_totals_add_up_to_group_totals(spark, odd):
    by_sender = feed_reports.sender_group_totals(spark, odd).collect()
    by_group = {r.group_key: r for r in feed_reports.feed_group_totals_all_formats(spark, odd).collect()}
    counts = {}
    for r in by_sender:
        counts[r.group_key] = counts.get(r.group_key, 0) + r.n_records
    assert counts == {k: r.n_records for k, r in by_group.items()}
