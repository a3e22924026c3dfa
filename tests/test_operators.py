"""Named transformations on the sample rows, and the measure and key edge cases."""

from __future__ import annotations

import logging
import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedframe.operators.aggregates import mean_by, total, total_and_mean_by, total_by
from feedframe.operators.dedup import copies_per, keep_one_per
from feedframe.operators.ordering import number_stored_rows, sort_by, sort_with_position
from feedframe.operators.transforms import apply_transform, named_transform

# Three small sample price tables, as rows (field1, group_key, prix).
F1 = [(2, "fruit", 7), (1, "fruit", 31), (1, "pain", 8), (4, "pain", 3), (1, "the", 44), (1, "the", 19)]
F2 = [(1, "sel", 310), (2, "sel", 52), (1, "riz", 977), (1, "riz", 86), (3, "miel", 640)]
F3 = [(7, "riz", 3.25), (1, "sel", 18.0), (2, "riz", 41.75), (1, "the", 9.5)]

EXPECTED = {
    "F1": (112, {"fruit": 38, "pain": 11, "the": 63}, {"fruit": 19.0, "pain": 5.5, "the": 31.5}, [3, 7, 8, 19, 31, 44]),
    "F2": (2065, {"sel": 362, "riz": 1063, "miel": 640}, {"sel": 181.0, "riz": 531.5, "miel": 640.0}, [52, 86, 310, 640, 977]),
    "F3": (72.5, {"riz": 45.0, "sel": 18.0, "the": 9.5}, {"riz": 22.5, "sel": 18.0, "the": 9.5}, [3.25, 9.5, 18.0, 41.75]),
}


def _sample(spark, name):
    rows = {"F1": F1, "F2": F2, "F3": F3}[name]
    kind = "double" if name == "F3" else "int"
    return spark.createDataFrame(rows, f"field1 bigint, group_key string, prix {kind}")


@pytest.mark.parametrize("name", ["F1", "F2", "F3"])
def test_named_transformations_on_samples(spark, name):
    df = _sample(spark, name)
    want_total, want_sums, want_means, want_sorted = EXPECTED[name]
    assert apply_transform(df, "sum").collect()[0].somme_prix == want_total
    assert {r.group_key: r.somme_prix for r in apply_transform(df, "groupby").collect()} == want_sums
    assert {r.group_key: r.moyenne_prix for r in apply_transform(df, "groupby_avg").collect()} == want_means
    assert [r.prix for r in apply_transform(df, "sort").collect()] == want_sorted
    assert apply_transform(df, "").collect() == df.collect()
    assert apply_transform(df, "groupby").columns == ["group_key", "somme_prix"]


def test_names_are_lower_cased_not_trimmed_or_split(spark, caplog):
    df = _sample(spark, "F1")
    assert apply_transform(df, "SUM").collect()[0][0] == 112
    assert apply_transform(df, "GroupBy").count() == 3
    with caplog.at_level(logging.WARNING):
        for name in ("sum,sort", " sum", "count"):
            assert apply_transform(df, name).collect() == df.collect()
    assert len([r for r in caplog.records if "unknown transformation" in r.getMessage()]) == 3
    caplog.clear()
    with caplog.at_level(logging.WARNING):
        named_transform("")
        named_transform(None)
    assert not caplog.records


def test_text_measure_reads_bad_cells_as_null(spark):
    df = spark.createDataFrame([("a", "10"), ("a", "abc"), ("a", "9")], "group_key string, prix string")
    assert total(df).collect()[0][0] == 19.0
    assert mean_by(df).collect()[0].moyenne_prix == 9.5


def test_overflow_follows_ansi_mode(spark):
    df = spark.createDataFrame([(9223372036854775807,), (1,)], "prix bigint")
    with pytest.raises(Exception, match="(?i)overflow"):
        total(df).collect()


def test_null_keys_and_measures(spark):
    rows = [("a", 1), ("a", None), ("a", 2), ("b", None), (None, 5), ("A", 7)]
    df = spark.createDataFrame(rows, "group_key string, prix bigint")
    assert {r.group_key: r.somme_prix for r in total_by(df).collect()} == {"a": 3, "b": None, None: 5, "A": 7}
    means = {r.group_key: r.moyenne_prix for r in mean_by(df).collect()}
    assert means["a"] == 1.5 and means["b"] is None
    both = {r.group_key: (r.somme_prix, r.moyenne_prix) for r in total_and_mean_by(df).collect()}
    assert both["a"] == (3, 1.5) and both["b"] == (None, None)


def test_empty_input(spark):
    df = spark.createDataFrame([], "group_key string, prix double")
    assert total(df).collect()[0][0] is None
    assert total_by(df).count() == 0 and mean_by(df).count() == 0


def test_nan_and_infinity(spark):
    rows = [("n", float("nan")), ("n", 1.0), ("i", float("inf")), ("i", 2.0), ("m", float("inf")), ("m", float("-inf"))]
    got = {r.group_key: r.somme_prix for r in total_by(spark.createDataFrame(rows, "group_key string, prix double")).collect()}
    assert math.isnan(got["n"]) and got["i"] == math.inf and math.isnan(got["m"])


def test_sort_order_and_positions(spark):
    rows = [(1, float("nan")), (2, None), (3, float("inf")), (4, -1.0), (5, float("-inf")), (6, 0.0)]
    df = spark.createDataFrame(rows, "id int, prix double")
    assert [r.id for r in sort_by(df).collect()] == [2, 5, 4, 6, 3, 1]
    pos = sort_with_position(df.repartition(3), "prix").collect()
    assert sorted(r.position for r in pos) == list(range(1, 7))
    assert [r.id for r in sorted(pos, key=lambda r: r.position)] == [2, 5, 4, 6, 3, 1]


def test_text_sorts_as_text(spark):
    df = spark.createDataFrame([("9",), ("10",), (" 12 ",), ("1",)], "prix string")
    assert [r.prix for r in sort_by(df).collect()] == [" 12 ", "1", "10", "9"]


def test_sort_is_an_ordered_permutation_across_partitions(spark):
    df = spark.range(0, 5000).select(F.col("id"), ((F.col("id") * 7919) % 1000).alias("prix")).repartition(7)
    got = sort_with_position(df, "prix", tie_break=("id",)).collect()
    assert sorted(r.id for r in got) == list(range(5000))
    ordered = sorted(got, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, 5001))
    assert all(a.prix <= b.prix for a, b in zip(ordered, ordered[1:]))


def test_positions_of_stored_rows(spark, scratch):
    df = spark.range(0, 100).select(F.col("id").alias("prix"))
    sort_by(df.repartition(4), "prix").write.parquet(f"{scratch}/sorted")
    back = number_stored_rows(spark.read.parquet(f"{scratch}/sorted")).collect()
    assert all(r.position == r.prix + 1 for r in back)


def test_missing_column_fails_every_named_transformation(spark):
    df = spark.createDataFrame([(1, "A")], "price int, group_key string")
    for name in ("sum", "groupby", "groupby_avg", "sort"):
        with pytest.raises(AnalysisException):
            apply_transform(df, name).collect()


def test_group_totals_add_up_and_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 17).cast("string").alias("group_key"), (F.col("id") * 3 - 1000).alias("prix")
    )
    grand = total(df).collect()[0][0]
    for parts in (1, 5, 11):
        sums = total_by(df.repartition(parts)).collect()
        assert sum(r.somme_prix for r in sums) == grand


def test_keep_one_per_record(spark):
    rows = [
        ("f", 1, "A", 1.0),
        ("f", 1, "A", 1.0),
        ("f", 2, None, float("nan")),
        ("f", 2, None, float("nan")),
        ("g", 1, " a ", None),
    ]
    df = spark.createDataFrame(rows, "file_name string, row_in_file int, group_key string, prix double")
    kept = keep_one_per(df)
    assert kept.columns == df.columns
    got = sorted((r.file_name, r.row_in_file, r.group_key) for r in kept.collect())
    assert got == [("f", 1, "A"), ("f", 2, None), ("g", 1, " a ")]
    with_map = df.withColumn("m", F.create_map(F.lit("k"), F.col("group_key")))
    assert keep_one_per(with_map).count() == 3


def test_keep_one_per_groups_after_dealing_over_every_task(spark):
    df = spark.range(100).selectExpr("concat('f', id % 3) AS file_name", "CAST(id AS INT) AS row_in_file", "id * 1.5D AS prix")
    kept = keep_one_per(df)
    assert kept.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert kept.count() == 100


def test_copies_are_counted_after_dealing_over_every_task(spark):
    df = spark.createDataFrame([("f", 1), ("f", 1), ("f", 2), ("g", 1)], "file_name string, row_in_file int")
    counts = copies_per(df)
    assert counts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(tuple(r) for r in counts.collect()) == [("f", 1, 2), ("f", 2, 1), ("g", 1, 1)]


def test_neighbouring_price_rows_are_dealt_together(spark):
    from feedframe.operators.dedup import BLOCK_KEY, BLOCK_ROWS, in_blocks

    rows = spark.range(20 * BLOCK_ROWS).selectExpr("'f' AS file_name", "CAST(id AS INT) AS row_in_file")
    odd = spark.createDataFrame([("f", 5), ("f", None), ("f", None), (None, 5), (None, 5), ("f", -1)], "file_name string, row_in_file int")
    dealt = in_blocks(rows.union(odd))
    tasks = dealt.select("file_name", "_block", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({(r.file_name, r._block) for r in tasks}) and len({r.task for r in tasks}) > 1
    counts = {(r.file_name, r.row_in_file): r.n_copies for r in copies_per(dealt, BLOCK_KEY, dealt=True).collect()}
    assert len(counts) == 20 * BLOCK_ROWS + 3
    assert {k: n for k, n in counts.items() if n > 1} == {("f", 5): 2, ("f", None): 2, (None, 5): 2}


def test_a_hot_sort_value_is_spread_over_partitions(spark):
    df = spark.range(0, 30000).select(
        "id", F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 1000).alias("prix")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r[1] for r in sort_by(df).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(sizes) < 10000 / 2


def test_text_measure_is_found_in_any_case(spark):
    df = spark.createDataFrame([("riz", "4"), ("riz", "abc")], "group_key string, PRIX string")
    assert total(df).first()[0] == 4.0


def test_delay_ignores_clock_changes(spark):
    from feedframe.plans.price_reports import seconds_between

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        times = "TIMESTAMP_NTZ'2026-03-28 23:00:00.9' AS a, TIMESTAMP_NTZ'2026-03-29 05:00:01' AS b"
        assert spark.sql(f"SELECT {times}").select(seconds_between("a", "b")).first()[0] == 6 * 3600 + 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
