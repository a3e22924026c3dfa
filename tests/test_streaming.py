"""Streaming ingests survive restarts: nothing lost, nothing written twice."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from feedframe.streaming.ingest import (
    LISTING_TASKS,
    QUARANTINE_SCHEMA,
    few_listing_tasks,
    read_ingested,
    start_csv_ingest,
    start_dedup_ingest,
    start_group_totals,
    start_json_ingest,
)

SCHEMA = "field1 bigint, group_key string, prix double, file_name string, row_in_file int"


def _name_from(landing):
    folder = os.path.basename(landing)
    return lambda path: F.regexp_replace(F.url_decode(path), "^.*?/" + folder + "/", "")


def test_dedup_and_totals_across_restarts(spark, scratch):
    # Made-up price rows delivered in three waves; the second repeats the first, as a restarted load does.
    source = f"{scratch}/src"
    waves = [
        [(1, "A", 1.0, "f1", 1), (1, "B", 2.0, "f1", 2)],
        [(1, "A", 1.0, "f1", 1), (1, "B", 2.0, "f1", 2), (1, None, 5.0, "f1", 3)],
        [(1, "A", float("nan"), "f2", 1), (1, "C", None, "f2", 2)],
    ]
    for wave in waves:
        spark.createDataFrame(wave, SCHEMA).write.mode("append").parquet(source)
        start_dedup_ingest(spark, source, SCHEMA, f"{scratch}/dedup", f"{scratch}/ck-dedup").awaitTermination()
        start_group_totals(spark, source, SCHEMA, f"{scratch}/totals", f"{scratch}/ck-totals").awaitTermination()
    kept = read_ingested(spark, f"{scratch}/dedup", SCHEMA).collect()
    assert sorted((r.file_name, r.row_in_file) for r in kept) == [("f1", 1), ("f1", 2), ("f1", 3), ("f2", 1), ("f2", 2)]
    totals = {r.group_key: r.somme_prix for r in spark.read.parquet(f"{scratch}/totals").collect()}
    assert totals["B"] == 4.0 and totals[None] == 5.0 and totals["C"] is None and math.isnan(totals["A"])


def test_file_ingests_load_each_file_once(spark, scratch):
    # Made-up delivered files: a semicolon CSV with a bad price and a quoted line break, a
    # comma CSV, and a JSON Lines file with a truncated line.
    landing, jlanding = f"{scratch}/landing", f"{scratch}/jlanding"
    os.makedirs(f"{landing}/in/d1")
    os.makedirs(f"{jlanding}/in")
    catalogue = spark.createDataFrame(
        [("in/d1/a.csv", ";", None), ("in/d1/b.csv", None, None), ("in/c.json", None, None)],
        "file_name string, sep string, json_layout string",
    )
    with open(f"{landing}/in/d1/a.csv", "w") as fh:
        fh.write('field1;group_key;prix\n1;A;1,5\n2;"B\nb";2\n')
    start_csv_ingest(
        spark, landing, lambda: catalogue, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck", _name_from(landing)
    ).awaitTermination()
    with open(f"{landing}/in/d1/b.csv", "w") as fh:
        fh.write("group_key,prix\nC,3\n")
    start_csv_ingest(
        spark, landing, lambda: catalogue, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck", _name_from(landing)
    ).awaitTermination()
    clean = sorted((r.file_name, r.record_no, r.group_key, r.prix) for r in read_ingested(spark, f"{scratch}/t").collect())
    assert clean == [("in/d1/a.csv", 2, "B\nb", 2.0), ("in/d1/b.csv", 1, "C", 3.0)]
    bad = read_ingested(spark, f"{scratch}/q", QUARANTINE_SCHEMA).collect()
    assert [(r.file_name, r.problem) for r in bad] == [("in/d1/a.csv", "bad_prix")]

    with open(f"{jlanding}/in/c.json", "w") as fh:
        fh.write('{"field1": 1, "group_key": "J", "prix": 4}\n{"broken\n')
    for _ in range(2):
        start_json_ingest(
            spark, jlanding, lambda: catalogue, f"{scratch}/jt", f"{scratch}/jq", f"{scratch}/jck", _name_from(jlanding)
        ).awaitTermination()
    assert [(r.group_key, r.prix) for r in read_ingested(spark, f"{scratch}/jt").collect()] == [("J", 4.0)]
    assert [r.problem for r in read_ingested(spark, f"{scratch}/jq", QUARANTINE_SCHEMA).collect()] == ["corrupt"]


def test_running_ingest_sees_new_catalogue_rows(spark, scratch):
    # Made-up files: the first has only a bad price; the second is catalogued and lands while the stream runs.
    landing, listed = f"{scratch}/landing", f"{scratch}/catalogue"
    os.makedirs(landing)
    columns = "file_name string, sep string"
    spark.createDataFrame([("a.csv", None)], columns).write.parquet(listed)
    with open(f"{landing}/a.csv", "w") as fh:
        fh.write("group_key,prix\nA,abc\n")
    query = start_csv_ingest(
        spark, landing, lambda: spark.read.parquet(listed), f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck",
        _name_from(landing), available_now=False,
    )
    try:
        query.processAllAvailable()
        assert read_ingested(spark, f"{scratch}/t").collect() == []
        spark.createDataFrame([("b.csv", ";")], columns).write.mode("append").parquet(listed)
        with open(f"{landing}/b.csv", "w") as fh:
            fh.write("group_key;prix\nB;2\n")
        query.processAllAvailable()
    finally:
        query.stop()
    assert [(r.group_key, r.prix) for r in read_ingested(spark, f"{scratch}/t").collect()] == [("B", 2.0)]


def _batches(table):
    return sorted(name for name in os.listdir(table) if name.startswith("batch_id="))


def test_small_delimited_files_share_a_batch_up_to_its_bytes(spark, scratch):
    # Made-up files, twelve of them with one record each.
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i in range(12):
        with open(f"{landing}/{i}.csv", "w") as fh:
            fh.write(f"group_key,prix\nA,{i}\n")
    catalogue = spark.createDataFrame([], "file_name string, sep string")
    start_csv_ingest(
        spark, landing, lambda: catalogue, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck", _name_from(landing),
        max_bytes_per_trigger=1 << 20,
    ).awaitTermination()
    assert _batches(f"{scratch}/t") == ["batch_id=0"]
    assert sorted(r.prix for r in read_ingested(spark, f"{scratch}/t").collect()) == list(range(12))


def test_files_of_a_batch_are_looked_up_in_few_tasks(spark, scratch):
    # Made-up files, a hundred of them; Spark looks up more than 32 files in a job of their own.
    landing, catalogue = f"{scratch}/landing", spark.createDataFrame([], "file_name string, json_layout string")
    os.makedirs(landing)
    for i in range(100):
        with open(f"{landing}/{i}.json", "w") as fh:
            fh.write(f'{{"group_key": "A", "prix": {i}}}\n')
    jobs, given = spark.sparkContext.statusTracker(), spark.conf.get(LISTING_TASKS)
    with few_listing_tasks(spark):
        query = start_json_ingest(
            spark, landing, lambda: catalogue, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck", _name_from(landing)
        )
        query.awaitTermination()
    stages = [jobs.getStageInfo(s) for j in jobs.getJobIdsForGroup(str(query.runId)) for s in jobs.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 100
    assert spark.conf.get(LISTING_TASKS) == given
    assert sorted(r.prix for r in read_ingested(spark, f"{scratch}/t").collect()) == list(range(100))


def test_dedup_ingest_writes_few_files_a_day(spark, scratch):
    # Made-up price rows of three delivery days, two thousand a day.
    rows = spark.range(6000).selectExpr(
        "1L AS field1", "'A' AS group_key", "1.0D AS prix",
        "concat('incoming/2026-01-0', id % 3 + 1, '/f', id % 30) AS file_name", "CAST(id AS INT) AS row_in_file",
    )
    rows.write.parquet(f"{scratch}/src")
    start_dedup_ingest(spark, f"{scratch}/src", SCHEMA, f"{scratch}/dedup", f"{scratch}/ck").awaitTermination()
    written = [name for _, _, names in os.walk(f"{scratch}/dedup") for name in names if name.endswith(".parquet")]
    assert len(written) == 3
    assert read_ingested(spark, f"{scratch}/dedup", SCHEMA).count() == 6000
