"""Library reports compared with their reference SQL, run by DuckDB over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest
from feedframe.plans import price_trends as pt

TABLES = ("feed_files", "csv_lines", "json_docs", "price_rows", "price_details")


def _norm(v):
    if v is None or isinstance(v, (bool, int, str, dt.date, dt.datetime)):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v if math.isinf(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return ("decimal", str(v.normalize()))
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    return tuple(_norm(x) for x in v)


def _duckdb(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def test_quotes_against_last_week(spark, data_root):
    """Means of few prices in cents often end in a five where others are rounded, so these are compared within a tolerance."""
    data_dir = os.path.join(data_root, "odd")
    key = lambda r: (r[0], str(r[1]), str(r[2]), r[3])
    _, expected = _duckdb(data_dir, pt.QUOTES_AGAINST_LAST_WEEK_SQL)
    got = sorted(map(tuple, pt.quote_check_job(spark, data_dir).collect()), key=key)
    assert len(got) == len(expected)
    for mine, theirs in zip(got, sorted(expected, key=key), strict=True):
        assert mine[:4] == theirs[:4] and (mine[4] == theirs[4] or mine[4] == pytest.approx(theirs[4], rel=1e-9, nan_ok=True))
