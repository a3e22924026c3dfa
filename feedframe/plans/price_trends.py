"""Prices over time: quotes against last week's prices, monthly trends and index, and the calendar of valid quotes.

All of them aggregate per group and day or month first. What they compare, join or number afterwards has a few rows per
group, however many prices a group has, so a hot group never lands in one task row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.operators.dedup import RECORD_KEY, keep_one_per
from feedframe.plans.tables import load

# A quote is checked against the prices of so many calendar days before its own.
QUOTE_CHECK_DAYS = 7

# The index of a month that can't be compared with the month before.
INDEX_START = 100.0

# Reference SQL (DuckDB, tables as views under their names) stating what each report returns.

QUOTES_AGAINST_LAST_WEEK_SQL = """
WITH p AS (SELECT group_key, CAST(priced_at AS DATE) AS day, prix
           FROM (SELECT DISTINCT ON (file_name, row_in_file) * FROM price_rows) WHERE prix IS NOT NULL)
SELECT detail_id, group_key, prix,
       (SELECT COUNT(*) FROM p WHERE p.group_key IS NOT DISTINCT FROM q.group_key
                                 AND CAST(q.quoted_at AS DATE) - p.day BETWEEN 1 AND 7) AS n_prix,
       (SELECT AVG(prix) FROM p WHERE p.group_key IS NOT DISTINCT FROM q.group_key
                                  AND CAST(q.quoted_at AS DATE) - p.day BETWEEN 1 AND 7) AS moyenne_prix
FROM price_details q
"""

MEAN_PRICE_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', priced_at) AS DATE) AS month, group_key, AVG(prix) AS moyenne_prix
           FROM (SELECT DISTINCT ON (file_name, row_in_file) * FROM price_rows) GROUP BY ALL)
SELECT m.month, m.group_key, m.moyenne_prix, b.moyenne_prix AS moyenne_precedente
FROM m LEFT JOIN m AS b ON b.group_key IS NOT DISTINCT FROM m.group_key AND b.month + INTERVAL 1 MONTH = m.month
"""

PRICE_INDEX_BY_MONTH_SQL = """
WITH RECURSIVE m AS (
  SELECT CAST(date_trunc('month', priced_at) AS DATE) AS month, group_key, AVG(prix) AS mean
  FROM (SELECT DISTINCT ON (file_name, row_in_file) * FROM price_rows) WHERE prix > 0 AND isfinite(prix) GROUP BY ALL
), v AS (
  SELECT m.month, COUNT(b.mean) AS n_groups, exp(AVG(ln(m.mean) - ln(b.mean))) AS variation
  FROM m LEFT JOIN m AS b ON b.group_key IS NOT DISTINCT FROM m.group_key AND b.month + INTERVAL 1 MONTH = m.month
  GROUP BY m.month
), chain AS (
  SELECT *, CAST(100 AS DOUBLE) AS indice FROM v WHERE n_groups = 0
  UNION ALL
  SELECT v.*, chain.indice * v.variation FROM v JOIN chain ON chain.month + INTERVAL 1 MONTH = v.month WHERE v.n_groups > 0
)
SELECT * FROM chain
"""

VALID_QUOTES_BY_DAY_SQL = """
WITH days AS (SELECT DISTINCT CAST(quoted_at AS DATE) AS day FROM price_details WHERE quoted_at IS NOT NULL)
SELECT day, group_key, COUNT(*) AS n_quotes, MIN(prix) AS min_prix,
       arg_min(detail_id, struct_pack(prix := prix, detail_id := detail_id)) AS detail_id
FROM days JOIN price_details ON day BETWEEN CAST(quoted_at AS DATE) AND valid_on
WHERE prix IS NOT NULL
GROUP BY day, group_key
"""


def with_recent_mean(quotes: DataFrame, rows: DataFrame, days: int = QUOTE_CHECK_DAYS) -> DataFrame:
    """``quotes`` with ``n_prix`` and ``moyenne_prix`` of their group's prices in the ``days`` calendar days before.

    The prices are summed per group and day. Each daily sum then counts for the days that follow it, which gives a small
    table to look quotes up in. A NULL group has prices of its own; a quote without a time has none.
    """
    prices = rows.where("prix IS NOT NULL").groupBy("group_key", F.to_date("priced_at").alias("day"))
    daily = prices.agg(F.sum("prix").alias("total"), F.count("*").alias("n"))
    later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day_after")
    recent = daily.select(F.col("group_key").alias("of"), later, "total", "n").groupBy("of", "day_after")
    recent = recent.agg(F.sum("n").alias("n_prix"), (F.sum("total") / F.sum("n")).alias("moyenne_prix"))
    same = F.col("group_key").eqNullSafe(F.col("of")) & (F.to_date("quoted_at") == F.col("day_after"))
    found = quotes.join(recent, same, "left").drop("of", "day_after")
    return found.withColumn("n_prix", F.coalesce("n_prix", F.lit(0)).cast("bigint"))


def quote_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed quote beside the mean price of its group in the week before, to find mispriced quotes."""
    rows = keep_one_per(load(spark, data_dir, "price_rows").select(*RECORD_KEY, "group_key", "prix", "priced_at"))
    quotes = load(spark, data_dir, "price_details").select("detail_id", "group_key", "prix", "quoted_at")
    return with_recent_mean(quotes, rows).select("detail_id", "group_key", "prix", "n_prix", "moyenne_prix")


def mean_by_month(rows: DataFrame) -> DataFrame:
    """Per calendar month and group: ``moyenne_prix``, and that of the month just before as ``moyenne_precedente``.

    The latter is NULL when the group has no row in that month, whatever it had earlier.
    """
    month = F.trunc(F.col("priced_at").cast("date"), "month").alias("month")
    means = rows.groupBy(month, "group_key").agg(F.avg("prix").alias("moyenne_prix"))
    history = Window.partitionBy("group_key").orderBy("month")
    follows = F.lag("month").over(history) == F.add_months("month", -1)
    return means.withColumn("moyenne_precedente", F.when(follows, F.lag("moyenne_prix").over(history)))


def _monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_one_per(load(spark, data_dir, "price_rows").select(*RECORD_KEY, "group_key", "prix", "priced_at"))


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each group's mean price moves from one calendar month to the next."""
    return mean_by_month(_monthly_prices(spark, data_dir))


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The general price level as one index, chained over the groups priced in both of two following months.

    Only finite prices above zero count. Every group weighs the same, so a group of many prices doesn't set the level.
    """
    usable = F.col("prix").between(5e-324, 1.7976931348623157e308)
    means = mean_by_month(_monthly_prices(spark, data_dir).where(usable))
    change = F.avg(F.ln("moyenne_prix") - F.ln("moyenne_precedente")).alias("change")
    months = means.groupBy("month").agg(F.count("moyenne_precedente").alias("n_groups"), change)
    # one row per calendar month is left
    since = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    chains = months.withColumn("chain", F.count_if(F.col("n_groups") == 0).over(since))
    level: Column = F.sum(F.coalesce("change", F.lit(0.0))).over(Window.partitionBy("chain").orderBy("month"))
    return chains.select("month", "n_groups", F.exp("change").alias("variation"), (INDEX_START * F.exp(level)).alias("indice"))


def valid_quote_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day on which anything was quoted and each group: the quotes valid that day, and the cheapest of them.

    A quote is valid from its day to ``valid_on``. Quotes of a group with the same span are one row before they are laid
    out over the calendar; of equal prices the smallest ``detail_id`` is named.
    """
    quotes = load(spark, data_dir, "price_details").select("detail_id", "group_key", "prix", F.to_date("quoted_at").alias("first"), "valid_on")
    calendar = quotes.select(F.col("first").alias("day")).where("day IS NOT NULL").distinct()
    last = calendar.agg(F.max("day")).first()[0]
    valid = quotes.where("prix IS NOT NULL AND first <= valid_on")
    spans = valid.groupBy("group_key", "first", F.least("valid_on", F.lit(last).cast("date")).alias("last"))
    spans = spans.agg(F.count("*").alias("n"), F.min(F.struct("prix", "detail_id")).alias("cheapest"))
    days = spans.select("group_key", "n", "cheapest", F.explode(F.sequence("first", "last")).alias("day"))
    found = days.join(calendar, "day", "left_semi").groupBy("day", "group_key").agg(F.sum("n").alias("n_quotes"), F.min("cheapest").alias("cheapest"))
    return found.select("day", "group_key", "n_quotes", F.col("cheapest.prix").alias("min_prix"), "cheapest.detail_id")
