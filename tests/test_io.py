"""Readers, writers and jobs on files written by the tests themselves."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools
import os

import pytest
from pyspark.sql import functions as F

from feedframe.functions.formats import UnsupportedFormatError
from feedframe.functions.paths import UnsafeDestinationError
from feedframe.plans import jobs
from feedframe.plans.jobs import copy_dataset, job_output, run_job, sorted_export
from feedframe.sinks.writers import (
    CSV_EXACT_OPTIONS,
    CSV_EXACT_READ_OPTIONS,
    UnsupportedColumnError,
    write_table,
)
from feedframe.sources.readers import read_by_format, read_source, read_table

# Small price files made up for the tests: comma CSV, semicolon CSV and a pretty JSON array.
F1_TEXT = "field1,group_key,prix\n2,fruit,7\n1,fruit,31\n1,pain,8\n4,pain,3\n1,the,44\n1,the,19\n"
F2_TEXT = "field1;group_key;prix\n1;sel;310\n2;sel;52\n1;riz;977\n1;riz;86\n3;miel;640\n"
F3_TEXT = (
    '[\n  {"field1": 7, "group_key": "riz", "prix": 3.25},\n  {"field1": 1, "group_key": "sel", "prix": 18.0},\n'
    '  {"field1": 2, "group_key": "riz", "prix": 41.75},\n  {"field1": 1, "group_key": "the", "prix": 9.5}\n]\n'
)


def _put(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_samples_load_with_inferred_types(spark, scratch):
    f1 = read_table(spark, _put(scratch, "f1.csv", F1_TEXT))
    f2 = read_table(spark, _put(scratch, "f2.csv", F2_TEXT), sep=";")
    f3 = read_table(spark, _put(scratch, "f3.json", F3_TEXT))
    assert f1.schema.simpleString() == "struct<field1:int,group_key:string,prix:int>"
    assert f2.schema.simpleString() == "struct<field1:int,group_key:string,prix:int>"
    assert f3.schema.simpleString() == "struct<field1:bigint,group_key:string,prix:double>"
    assert [r.prix for r in f2.orderBy("prix").collect()] == [52, 86, 310, 640, 977]
    assert f3.count() == 4


def test_json_layouts_give_the_same_rows(spark, scratch):
    one_line = F3_TEXT.replace("\n", "")
    lines = "\n".join(
        line.strip().rstrip(",") for line in F3_TEXT.splitlines() if line.strip().startswith("{")
    )
    want = sorted(read_table(spark, _put(scratch, "pretty.json", F3_TEXT)).collect())
    for name, text in (("one.json", one_line), ("lines.json", lines)):
        assert sorted(read_table(spark, _put(scratch, name, text)).collect()) == want
    assert sorted(read_by_format(spark, _put(scratch, "l2.json", lines), "JSON").collect()) == want


def test_extension_rules(spark, scratch):
    upper = _put(scratch, "X.CSV", F1_TEXT)
    assert read_table(spark, upper).count() == 6
    os.makedirs(f"{scratch}/d")
    _put(f"{scratch}/d", "a.csv", F1_TEXT)
    assert read_table(spark, f"{scratch}/d/*.csv").count() == 6
    spark.range(3).write.parquet(f"{scratch}/dir.parquet")
    assert read_table(spark, f"{scratch}/dir.parquet/").count() == 3
    tsv = _put(scratch, "x.tsv", F1_TEXT.replace(",", "\t"))
    with pytest.raises(UnsupportedFormatError, match="csv, json, parquet"):
        read_table(spark, tsv)
    assert read_table(spark, tsv, "csv", sep="\t").count() == 6


def test_permissive_csv(spark, scratch):
    path = _put(scratch, "short.csv", "a,b,c\n1,2\n1,2,3,4\n")
    rows = read_table(spark, path).collect()
    assert rows[0].c is None and rows[1].c == 3
    wrong = read_table(spark, _put(scratch, "f2.csv", F2_TEXT))
    assert len(wrong.columns) == 1


def test_read_source_has_no_presets(spark, scratch):
    path = _put(scratch, "f1.csv", F1_TEXT)
    raw = read_source(spark, "csv", path)
    assert raw.columns == ["_c0", "_c1", "_c2"] and raw.count() == 7
    assert read_source(spark, "csv", path, {"header": "true"}).count() == 6


def test_default_csv_sink_loses_spaces_and_empty_text(spark, scratch):
    rows = [(" a ", "", None, dt.datetime(2024, 1, 1, 0, 0, 7, 179575))]
    df = spark.createDataFrame(rows, "s string, e string, n string, t timestamp_ntz")
    out = write_table(df, f"{scratch}/csv", "csv")
    back = read_table(spark, out, "csv", schema=df.schema).collect()[0]
    assert back.s == "a" and back.e is None and back.n is None
    assert back.t == dt.datetime(2024, 1, 1, 0, 0, 7, 179000)
    with open(next(p for p in (os.path.join(out, f) for f in os.listdir(out)) if p.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "s,e,n,t"


def test_exact_csv_round_trip(spark, scratch):
    # Made-up notes with every character class that default CSV options damage.
    notes = [" padded ", "", None, 'say "hi"', "a,b;c|d", "back\\slash", "two\nlines", "crlf\r\nend", "tab\t", "😀", "x" * 5000]
    rows = [
        (i, n, decimal.Decimal("-12.34"), dt.datetime(2024, 1, 1, 0, 0, 7, 179575), dt.date(2024, 2, 29), i % 2 == 0)
        for i, n in enumerate(notes)
    ]
    schema = "id bigint, note string, prix decimal(12,2), t timestamp_ntz, d date, b boolean"
    df = spark.createDataFrame(rows, schema)
    out = write_table(df, f"{scratch}/exact", "csv", options=CSV_EXACT_OPTIONS)
    back = read_table(spark, out, "csv", schema=df.schema, options=CSV_EXACT_READ_OPTIONS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_sink_omits_nulls_and_keeps_text(spark, scratch):
    df = spark.createDataFrame([(1, None, " a\t"), (2, "x", "")], "id int, n string, s string")
    out = write_table(df, f"{scratch}/json", "json")
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".json"))
    assert '"n"' not in text.splitlines()[0] or '"n"' not in text
    assert sorted(read_table(spark, out, "json", schema=df.schema, json_layout="lines").collect()) == sorted(df.collect())


def test_writer_refuses_unknown_format_and_nested_csv(spark, scratch):
    df = spark.createDataFrame([(1, ["a"])], "id int, tags array<string>")
    for name in ("avro", "xml", ""):
        with pytest.raises(UnsupportedFormatError):
            write_table(df, f"{scratch}/bad-{name}", name)
        assert not os.path.exists(f"{scratch}/bad-{name}")
    with pytest.raises(UnsupportedColumnError):
        write_table(df, f"{scratch}/nested", "csv")
    assert not os.path.exists(f"{scratch}/nested")
    write_table(df, f"{scratch}/nested", "PARQUET")
    assert read_table(spark, f"{scratch}/nested", "parquet").count() == 1


def test_save_modes(spark, scratch):
    first, second = spark.range(0, 10), spark.range(10, 13)
    counts = {}
    for mode in ("overwrite", "append", "ignore", "error"):
        folder = f"{scratch}/{mode}"
        write_table(first, folder, "parquet")
        try:
            write_table(second, folder, "parquet", mode)
        except Exception:
            counts[mode] = ("raised", spark.read.parquet(folder).count())
            continue
        counts[mode] = spark.read.parquet(folder).count()
    assert counts == {"overwrite": 3, "append": 13, "ignore": 10, "error": ("raised", 10)}


JOB_INPUTS = {"csv": ("f2.csv", F2_TEXT, ";"), "json": ("f3.json", F3_TEXT, ","), "parquet": (None, None, ",")}
TRANSFORMS = ("sum", "groupby", "sort", "groupby_avg", "")


@pytest.mark.parametrize(
    "in_fmt,transform,out_fmt", list(itertools.product(JOB_INPUTS, TRANSFORMS, ("csv", "json", "parquet")))
)
def test_job_combinations(spark, scratch, in_fmt, transform, out_fmt):
    name, text, sep = JOB_INPUTS[in_fmt]
    if in_fmt == "parquet":
        src = f"{scratch}/in.parquet"
        read_table(spark, _put(scratch, "f1.csv", F1_TEXT)).write.parquet(src)
    else:
        src = _put(scratch, name, text)
    source = read_table(spark, src, sep=sep)
    out = run_job(spark, src, f"{scratch}/out", transform=transform, sep=sep, output_format=out_fmt)
    want = {"sum": 1, "groupby": 3, "groupby_avg": 3}.get(transform, source.count())
    back = job_output(spark, out, out_fmt)
    assert back.count() == want
    if transform == "sum":
        total = sum(r.prix for r in source.collect())
        assert float(back.collect()[0][0]) == pytest.approx(total)


def test_job_refuses_before_reading(spark, scratch):
    src = _put(scratch, "in.csv", F1_TEXT)
    with pytest.raises(UnsupportedFormatError):
        run_job(spark, src, f"{scratch}/out", output_format="avro")
    for dst in (src, scratch):
        with pytest.raises(UnsafeDestinationError):
            run_job(spark, src, dst, transform="sum")
    assert open(src).read() == F1_TEXT
    run_job(spark, src, f"{scratch}/in.csvx", transform="sum")
    parquet_src = f"{scratch}/typed.parquet"
    spark.createDataFrame([(1, ["a"])], "id int, tags array<string>").write.parquet(parquet_src)
    with pytest.raises(UnsupportedColumnError):
        run_job(spark, parquet_src, f"{scratch}/nested-out")
    assert not os.path.exists(f"{scratch}/nested-out")


def test_job_rerun_replaces_output(spark, scratch):
    src = _put(scratch, "in.csv", F1_TEXT)
    for _ in range(2):
        out = run_job(spark, src, f"{scratch}/out", transform="groupby")
    assert job_output(spark, out, schema="group_key string, somme_prix double").count() == 3


def test_job_keeps_exact_keys_in_csv(spark, scratch):
    src = f"{scratch}/keys.parquet"
    keys = [" A", "A ", "A\t", "", None, "\uff23", "\u00e9", "e\u0301", "k" * 3000]
    spark.createDataFrame([(k, 1.0) for k in keys], "group_key string, prix double").write.parquet(src)
    out = run_job(spark, src, f"{scratch}/out", transform="groupby")
    back = job_output(spark, out, schema="group_key string, somme_prix double").collect()
    assert sorted((r.group_key is None, r.group_key or "") for r in back) == sorted(
        (k is None, k or "") for k in keys
    )


def test_sorted_export_writes_ordered_parts(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    src = f"{scratch}/src.parquet"
    spark.range(0, 2000).select(((F.col("id") * 7919) % 2000).alias("prix")).repartition(5).write.parquet(src)
    try:
        result = sorted_export(spark, src, f"{scratch}/sorted", output_format="parquet").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.position for r in result) == list(range(1, 2001))
    from feedframe.operators.ordering import number_stored_rows

    stored = number_stored_rows(spark.read.parquet(f"{scratch}/sorted")).collect()
    assert all(r.prix == r.position - 1 for r in stored)
    assert len([f for f in os.listdir(f"{scratch}/sorted") if f.endswith(".parquet")]) > 1


def test_copy_between_file_systems_leaves_settings(spark, scratch):
    before = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    mount = "t" + os.path.basename(scratch).replace("-", "").replace("_", "").lower()
    opts = {f"fs.viewfs.mounttable.{mount}.link./data": f"file://{scratch}/second"}
    os.makedirs(f"{scratch}/second")
    src = _put(scratch, "codes.csv", 'code,note\n007," padded "\n008,"a\nb"\n')
    copy_dataset(spark, src, f"viewfs://{mount}/data/codes.csv", destination_options=opts)
    back = read_table(spark, "/data/codes.csv", "csv", base_uri=f"viewfs://{mount}", options={**opts, "multiLine": "true", "inferSchema": "false"})
    assert sorted((r.code, r.note) for r in back.collect()) == [("007", " padded "), ("008", "a\nb")]
    assert spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") == before


def test_reloading_a_day_replaces_only_that_day(spark, scratch):
    from feedframe.plans.daily_load import backfill, load_days, read_loaded

    schema = "file_name string, row_in_file int, prix double"
    first = spark.createDataFrame(
        [("incoming/2026-01-01/s/a.parquet", 1, 1.0), ("incoming/2026-01-01/s/a.parquet", 1, 1.0),
         ("incoming/2026-01-02/s/b.parquet", 1, 2.0), ("elsewhere/c.parquet", 1, 3.0)],
        schema,
    )
    table = f"{scratch}/daily"
    backfill(spark, first, table)
    fixed = spark.createDataFrame([("incoming/2026-01-02/s/b.parquet", 1, 20.0)], schema)
    load_days(fixed, table, [dt.date(2026, 1, 2)])
    load_days(fixed, table, [dt.date(2026, 1, 2)])
    got = sorted((str(r.load_day), r.prix) for r in read_loaded(spark, table).collect())
    assert got == [("2026-01-01", 1.0), ("2026-01-02", 20.0), ("None", 3.0)]


def test_command_line_job(scratch):
    import subprocess
    import sys

    src = _put(scratch, "f2.csv", F2_TEXT)
    out = f"{scratch}/cli-out"
    env = {**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    done = subprocess.run(
        [sys.executable, "-m", "feedframe.plans.jobs", src, out, "--sep", ";", "--transform", "GroupBy",
         "--output-format", "json"],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".json"))
    assert sorted(text.split()) == sorted(
        ['{"group_key":"miel","somme_prix":640}', '{"group_key":"riz","somme_prix":1063}', '{"group_key":"sel","somme_prix":362}']
    )


def test_empty_csv_output_is_a_header_line(spark, scratch):
    out = write_table(spark.createDataFrame([], "a int, b string"), f"{scratch}/empty", "csv")
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert [open(os.path.join(out, f)).read() for f in parts] == ["a,b\n"]


def test_job_paths_resolve_against_a_base_uri(spark, scratch):
    before = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    _put(scratch, "in.csv", F1_TEXT)
    base = "file://" + scratch
    out = run_job(spark, "in.csv", "out", transform="sum", base_uri=base)
    assert out == base + "/out"
    assert job_output(spark, out, schema="somme_prix double").collect()[0][0] == 112.0
    qualified = run_job(spark, "in.csv", "file://" + scratch + "/other", transform="sum", base_uri=base)
    assert qualified == "file://" + scratch + "/other"
    assert spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") == before


def test_mixed_json_folder_keeps_every_record(spark, scratch):
    # Made-up files: an array over several lines, a one-line array, and lines of which one is damaged.
    folder = f"{scratch}/mixed"
    os.makedirs(folder)
    _put(folder, "a.json", '[\n  {"prix": 1},\n  {"prix": 2}\n]\n')
    _put(folder, "b.json", '[{"prix": 4}, {"prix": 8}]')
    _put(folder, "c.json", ' \t\n{"prix": 16}\n{"prix": 32}\n{"prix": 6\n{"prix": 64.5}\n')
    rows = read_table(spark, folder, "json")
    assert rows.count() == 8 and rows.agg(F.sum("prix")).first()[0] == 127.5
    out = run_job(spark, folder, f"{scratch}/sum", transform="sum", input_format="json")
    assert job_output(spark, out).first()[0] == 127.5
    copy = copy_dataset(spark, folder, f"{scratch}/copy", "json")
    assert read_table(spark, copy, "json").agg(F.sum("prix")).first()[0] == 127.5


def test_jobs_refuse_their_source_on_another_default_file_system(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    os.makedirs(f"{scratch}/in")
    spark.createDataFrame([("riz", 3.5)], "group_key string, prix double").write.parquet(f"file://{scratch}/in/x.parquet")
    conf.set("fs.viewfs.mounttable.m.link./data", f"file://{scratch}")
    conf.set("fs.defaultFS", "viewfs://m/")
    try:
        source = "viewfs://m/data/in/x.parquet"
        for job in (run_job, sorted_export, copy_dataset):
            with pytest.raises(UnsafeDestinationError):
                job(spark, source, "/data/in")
        assert spark.read.parquet(source).count() == 1
    finally:
        conf.set("fs.defaultFS", before)


def test_jobs_refuse_what_a_wildcard_source_matches(spark, scratch):
    day = f"{scratch}/2026-01"
    spark.range(3).write.parquet(f"{day}/x.parquet")
    for job in (run_job, sorted_export, copy_dataset):
        with pytest.raises(UnsafeDestinationError):
            job(spark, f"{scratch}/2026-*/x.parquet", day)
    assert spark.read.parquet(f"{day}/x.parquet").count() == 3


def test_staged_days_load_one_at_a_time(spark, scratch):
    from feedframe.plans.daily_load import load_staged_day, read_loaded, stage_by_day

    names = ["incoming/2026-01-02/s/a.parquet", "incoming/2026-01-01/s/b.parquet", "other/c.parquet"]
    rows = spark.createDataFrame([(n, i) for n in names for i in (1, 2, 2)], "file_name string, row_in_file int")
    days = stage_by_day(rows, f"{scratch}/staged")
    assert days == ["load_day=2026-01-01", "load_day=2026-01-02", "load_day=__HIVE_DEFAULT_PARTITION__"]
    for day in [*days, days[1]]:
        load_staged_day(spark, f"{scratch}/staged", f"{scratch}/table", day)
    got = sorted((r.file_name, r.row_in_file, str(r.load_day)) for r in read_loaded(spark, f"{scratch}/table").collect())
    assert got == sorted((n, i, d) for n, d in zip(names, ["2026-01-02", "2026-01-01", "None"]) for i in (1, 2))


def test_text_equal_to_the_null_marker_survives_exact_csv(spark, scratch):
    rows = [("\\N",), ("\\\\N",), (None,), ("",), ("N",), ("x\\N",)]
    df = spark.createDataFrame(rows, "note string")
    out = write_table(df, f"{scratch}/exact", "csv", options=CSV_EXACT_OPTIONS)
    back = read_table(spark, out, "csv", schema=df.schema, options=CSV_EXACT_READ_OPTIONS)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_rerun_without_problems_removes_the_earlier_quarantine(spark, scratch):
    from feedframe.plans.feeds import write_with_quarantine

    columns = "file_name string, record_no bigint, problem string"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_with_quarantine(spark.createDataFrame([("a.csv", 1, "bad_prix")], columns), f"{scratch}/t")
        write_with_quarantine(spark.createDataFrame([("a.csv", 1, None)], columns), f"{scratch}/t")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.kind for r in spark.read.parquet(f"{scratch}/t").collect()] == ["clean"]


def test_one_damaged_line_costs_no_other_record(spark, scratch):
    folder = os.path.join(scratch, "damaged")
    os.makedirs(folder)
    lines = lambda first: "".join(f'{{"group_key":"g","prix":{i}}}\n' for i in range(first, first + 10))
    damaged = _put(folder, "a.json", lines(0) + "[broken\n")
    assert read_table(spark, damaged).where("prix IS NOT NULL").count() == 10
    _put(folder, "x[1].json", "[broken\n" + lines(10))
    assert sorted(r.prix for r in read_table(spark, folder, "json").where("prix IS NOT NULL").collect()) == list(range(20))
    out = run_job(spark, folder, f"{scratch}/damaged-sum", transform="sum", input_format="json")
    assert job_output(spark, out).first()[0] == 190
    copy = copy_dataset(spark, folder, f"{scratch}/damaged-copy", "json")
    assert read_table(spark, copy, "json").agg(F.sum("prix")).first()[0] == 190


def test_json_folder_reads_each_file_in_its_own_layout(spark, scratch):
    from feedframe.plans.feeds import load_json_folder

    folder = os.path.join(scratch, "folder")
    os.makedirs(folder)
    texts = {
        "doc.json": '[\n {"prix": 1, "field1": 2.0},\n "{}", null, {"prix": "3"}\n]',
        "lone.json": '\ufeff{\n "group_key": " é"\n}',
        "lines.json": '\n{"prix":1,"prix":2}\r\n[{"prix":3}]\n{"prix":4} {"prix":5}\n{"field1":1.5}',
        "x{1}*.json": '{"prix":6}\n{"prix":7}',
        "number.json": "12",
        "empty.json": " \n",
    }
    for name, text in texts.items():
        _put(folder, name, text)
    name = lambda path: F.regexp_extract(F.url_decode(path), "([^/]*)$", 1)
    want = {
        "doc.json": [(1, 2, None, 1.0, False), (2, None, None, None, True), (3, None, None, None, True), (4, None, None, None, False)],
        "lone.json": [(1, None, " é", None, False)],
        "lines.json": [(2, None, None, 2.0, False), (3, None, None, None, True), (4, None, None, None, True), (5, None, None, None, False)],
        "x{1}*.json": [(1, None, None, 6.0, False), (2, None, None, 7.0, False)],
        "number.json": [(1, None, None, None, True)],
    }
    got = load_json_folder(spark, folder, f"{scratch}/loaded", name=name)
    assert sorted(map(tuple, got.collect())) == sorted((f, *r) for f, rows in want.items() for r in rows)
    texts_aside = spark.read.parquet(f"{scratch}/loaded/kind=corrupt").where("file_name = 'lines.json'")
    assert sorted(r.text for r in texts_aside.collect()) == ['[{"prix":3}]', '{"prix":4} {"prix":5}']


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_sorted_export_is_written_once_and_numbered_as_stored(spark, scratch, fmt, monkeypatch):
    rows = [(i * 37 % 101 / 4 if i % 9 else None, f'line "{i}"\nnext, \\N' if i % 5 else None, i) for i in range(400)]
    source = f"{scratch}/in.parquet"
    spark.createDataFrame(rows, "prix double, note string, id int").repartition(5).write.parquet(source)
    written = []
    monkeypatch.setattr(jobs, "write_table", lambda df, path, *args, **kw: written.append(path) or write_table(df, path, *args, **kw))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted_export(spark, source, f"{scratch}/out", output_format=fmt).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert written == [f"{scratch}/out"] and sorted((r.id, r.prix, r.note) for r in got) == sorted((i, p, n) for p, n, i in rows)
    parts = sorted(f for f in os.listdir(f"{scratch}/out") if f.startswith("part-"))
    stored = [r.id for part in parts for r in job_output(spark, f"{scratch}/out/{part}", fmt, schema="prix double, note string, id int").collect()]
    assert len(parts) > 1 and stored == [r.id for r in sorted(got, key=lambda r: r.position)]
    assert [r.position for r in sorted(got, key=lambda r: (r.prix is not None, r.prix, r.position))] == list(range(1, 401))
