"""Reports that compare prices over time and between senders, against plain Python on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata
from collections import defaultdict

import pytest

from feedframe.functions.text import decimal_with_any_mark
from feedframe.plans import feed_reports, job_reports, quarantine, redelivery
from feedframe.plans.compaction import compact_by_month
from feedframe.plans.price_trends import mean_by_month, with_recent_mean

DAY = dt.datetime(2026, 1, 10, 13, 30)


def test_quotes_see_the_seven_days_before_their_own(spark):
    ago = lambda days, **clock: DAY.replace(hour=0, minute=0) - dt.timedelta(days=days) + dt.timedelta(**clock)
    prices = [("A", 1.0, ago(0)), ("A", 2.0, ago(1, hours=23)), ("A", 4.0, ago(7)), ("A", 8.0, ago(8, hours=23)), ("A", None, ago(2)), (None, 16.0, ago(3)), ("a", 32.0, ago(3)), ("N", math.nan, ago(3)), ("N", 1.0, ago(2))]
    rows = spark.createDataFrame(prices, "group_key string, prix double, priced_at timestamp_ntz")
    quotes = spark.createDataFrame([(1, "A", DAY), (2, None, DAY), (3, "A", None), (4, "B", DAY), (5, "N", DAY)], "id long, group_key string, quoted_at timestamp_ntz")
    got = {r.id: (r.n_prix, r.moyenne_prix) for r in with_recent_mean(quotes, rows).collect()}
    assert math.isnan(got.pop(5)[1])
    assert got == {1: (2, 3.0), 2: (1, 16.0), 3: (0, None), 4: (0, None)}


def test_months_are_compared_with_the_month_just_before(spark):
    at = lambda year, month, day=5: dt.datetime(year, month, day)
    prices = [("A", 1.0, at(2025, 11)), ("A", 3.0, at(2025, 12)), ("A", 5.0, at(2025, 12, 31)), ("A", 7.0, at(2026, 1)), ("A", 9.0, at(2026, 3)), (None, 2.0, at(2025, 12)), (None, None, at(2026, 1)), (None, 6.0, at(2026, 2))]
    rows = spark.createDataFrame(prices, "group_key string, prix double, priced_at timestamp_ntz")
    got = {(r.group_key, r.month.month): (r.moyenne_prix, r.moyenne_precedente) for r in mean_by_month(rows).collect()}
    assert got == {
        ("A", 11): (1.0, None), ("A", 12): (4.0, 1.0), ("A", 1): (7.0, 4.0), ("A", 3): (9.0, None),
        (None, 12): (2.0, None), (None, 1): (None, 2.0), (None, 2): (6.0, None),
    }


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _same(a: float | None, b: float | None) -> bool:
    return a == b or (a is not None and b is not None and (math.isnan(a) and math.isnan(b) or a == pytest.approx(b, rel=1e-9)))


def test_senders_are_compared_with_all_others(spark, odd):
    senders = {r.file_name: r.sender for r in spark.read.parquet(f"{odd}/feed_files.parquet").collect()}
    prices = defaultdict(lambda: defaultdict(list))
    for r in feed_reports.feed_ingest_all_formats(spark, odd).where("prix IS NOT NULL").collect():
        prices[r.group_key][senders.get(r.file_name)].append(r.prix)
    got = feed_reports.sender_price_check(spark, odd).collect()
    assert len(got) == sum(map(len, prices.values()))
    for r in got:
        own = prices[r.group_key][r.sender]
        others = [p for sender, ps in prices[r.group_key].items() if sender != r.sender for p in ps]
        assert (r.n_prix, r.n_autres) == (len(own), len(others))
        assert _same(r.moyenne_prix, sum(own) / len(own)) and _same(r.moyenne_autres, sum(others) / len(others) if others else None)


def test_spread_and_totals_of_all_formats(spark, odd):
    prices, counts = defaultdict(list), defaultdict(int)
    for r in feed_reports.feed_ingest_all_formats(spark, odd).collect():
        counts[r.group_key] += 1
        prices[r.group_key] += [] if r.prix is None else [r.prix]
    order = lambda p: (math.isnan(p), p)
    for r in feed_reports.group_price_spread(spark, odd).collect():
        ranked = sorted(prices[r.group_key], key=order)
        if not ranked:
            assert (r.min_prix, r.max_prix, r.mediane_approx) == (None, None, None)
            continue
        assert _same(r.min_prix, ranked[0]) and _same(r.max_prix, ranked[-1])
        assert order(ranked[(len(ranked) - 1) // 2]) <= order(r.mediane_approx) <= order(ranked[len(ranked) // 2]) or len(ranked) > 1000
    totals = feed_reports.feed_group_totals_all_formats(spark, odd).collect()
    assert {r.group_key: r.n_records for r in totals} == counts
    assert all(_same(r.somme_prix, sum(prices[r.group_key]) if prices[r.group_key] else None) for r in totals)


def test_group_key_variants(spark, odd):
    counts = defaultdict(int)
    for r in feed_reports.feed_ingest_all_formats(spark, odd).where("group_key IS NOT NULL").collect():
        counts[r.group_key] += 1
    alike = defaultdict(list)
    for key in counts:
        alike[unicodedata.normalize("NFKC", key).lower().strip()].append(key)
    want = {(key, form, counts[key]) for form, keys in alike.items() if len(keys) > 1 for key in keys}
    assert want and {tuple(r) for r in feed_reports.group_key_variants(spark, odd).collect()} == want


def test_prices_with_any_decimal_mark(spark):
    cells = {"12,50": 12.5, " -1.5\t": -1.5, "1,234": 1.234, "+7": 7.0, "1.234,5": None, "12 EUR": None, "": None, ",5": None, "5,": None, None: None}
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert {r.c: r.v for r in df.select("c", decimal_with_any_mark("c").alias("v")).collect()} == cells


def _held(spark, root):
    keys = lambda df: sorted((r.file_name, r.record_no) for r in df.collect())
    return keys(quarantine.clean_records(spark, root)), keys(quarantine.quarantined_records(spark, root))


def test_a_stopped_replay_leaves_each_record_in_one_table(spark, scratch, monkeypatch):
    rows = [("f", 1, None, "A", 1.0, None, "1"), ("f", 2, None, "A", None, "bad_prix", "2,5"), ("f", 3, 1, None, None, "bad_prix", "abc"), ("f", 4, 1, "B", None, "cell_count", "2,5")]
    layout = "file_name string, record_no long, field1 long, group_key string, prix double, problem string, prix_text string"
    root = f"{scratch}/feed"
    quarantine.store_first_load(spark.createDataFrame(rows, layout), root)
    written = []

    def stop_at_the_second(df, path, *args, **kwargs):
        written.append(path)
        if len(written) == 2:
            raise KeyboardInterrupt
        return write(df, path, *args, **kwargs)

    write = quarantine.write_table
    monkeypatch.setattr(quarantine, "write_table", stop_at_the_second)
    with pytest.raises(KeyboardInterrupt):
        quarantine.replay(spark, root, quarantine.respelled_price)
    monkeypatch.undo()
    for _ in range(2):  # a rerun after the stop, and one more
        quarantine.replay(spark, root, quarantine.respelled_price)
        assert _held(spark, root) == ([("f", 1), ("f", 2)], [("f", 3), ("f", 4)])
    assert quarantine.clean_records(spark, root).where("record_no = 2").first().prix == 2.5


def test_replayed_records_are_new_to_the_clean_table(spark, odd):
    replayed = job_reports.quarantine_replay_job(spark, odd)
    known = feed_reports.feed_ingest_all_formats(spark, odd).select("file_name", "record_no")
    assert replayed.count() > 0 and replayed.where("prix IS NULL").count() == 0
    assert replayed.join(known, ["file_name", "record_no"]).count() == 0


def test_every_delivered_record_is_accounted_for(spark, odd):
    report = {r.file_name: r for r in feed_reports.load_reconciliation_job(spark, odd).collect()}
    table = lambda name: spark.read.parquet(f"{odd}/{name}.parquet").select("file_name")
    names = [{r.file_name for r in table(t).collect()} for t in ("feed_files", "csv_lines", "json_docs", "price_rows")]
    assert report.keys() == set().union(*names) and {f for f, r in report.items() if r.listed} == names[0]
    assert all(r.n_delivered == r.n_repeats + r.n_quarantined + r.n_loaded for r in report.values())
    assert sum(r.n_loaded for r in report.values()) == feed_reports.feed_ingest_all_formats(spark, odd).count()
    assert sum(r.n_quarantined for r in report.values()) == feed_reports.feed_problem_summary(spark, odd).selectExpr("sum(n_records)").first()[0]


def test_a_redelivered_file_replaces_its_first_version(spark, scratch, monkeypatch):
    frame = lambda rows: spark.createDataFrame(rows, "file_name string, row_in_file int, prix double")
    held = lambda: sorted(tuple(r) for r in redelivery.current_records(spark, table).collect())
    table = f"{scratch}/prices"
    first = [("a", 1, 1.0), ("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 3.0), ("c", 1, 4.0)]
    redelivery.store_deliveries(frame(first), table)
    assert held() == sorted(set(first))
    again, files = frame([("a", 1, 9.0)]), frame([("a", 0, 0.0), ("b", 0, 0.0)])  # nothing is left of b

    write, written = redelivery.write_table, []
    monkeypatch.setattr(redelivery, "write_table", lambda df, path, *args: written.append(path) or (write(df, path, *args) if len(written) < 2 else 1 / 0))
    with pytest.raises(ZeroDivisionError):  # a stop before the load is complete
        redelivery.reload_files(again, files, table)
    assert held() == sorted(set(first))
    monkeypatch.undo()
    for _ in range(2):
        redelivery.reload_files(again, files, table)
        assert held() == [("a", 1, 9.0), ("c", 1, 4.0)]


def test_small_files_become_one_per_month(spark, scratch):
    rows = [(f"f{i % 40}", i, None if i % 7 == 0 else i / 3) for i in range(2000)] * 2
    files = [(f"f{i}", dt.datetime(2026, 1 + i % 3, 28)) for i in range(39)]
    spark.createDataFrame(rows, "file_name string, row_in_file int, prix double").repartition(40, "file_name").write.parquet(f"{scratch}/small")
    catalogue = spark.createDataFrame(files, "file_name string, arrived_at timestamp_ntz")
    month = {f: at.date().replace(day=1) for f, at in files}
    want = sorted(map(repr, ((*r, month.get(r[0])) for r in rows)))
    stored = compact_by_month(spark.read.parquet(f"{scratch}/small"), catalogue, f"{scratch}/months")
    assert sorted(repr(tuple(r)) for r in stored.collect()) == want
    count = lambda root: {d: sum(f.endswith(".parquet") for f in os.listdir(f"{root}/{d}")) for d in os.listdir(root) if "=" in d}
    assert set(count(f"{scratch}/months").values()) == {1} and len(count(f"{scratch}/months")) == 4
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it joins parts as small as these
    try:
        again = compact_by_month(stored.drop("arrival_month"), catalogue, f"{scratch}/again", file_bytes=4000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(repr(tuple(r)) for r in again.collect()) == want and max(count(f"{scratch}/again").values()) > 1
