"""Totals and means of a measure, over a whole table or per group.

All are plain Spark aggregates: partial sums are taken in every task before
the shuffle, so a hot group (one key holding a large share of the rows) sends
one partial row per task, never its rows. NULL measures are skipped, also in a
mean's divisor; an all-NULL group gives NULL, never 0; a NULL key is a group of
its own; keys compare exactly as stored. NaN makes a sum NaN, +infinity makes
it +infinity; overflow follows the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Default column names of the named transformations.
KEY = "group_key"
VALUE = "prix"
TOTAL = "somme_prix"
MEAN = "moyenne_prix"


def measure(df: DataFrame, value: str) -> Column:
    """The measure column; a text measure is read as DOUBLE and bad text becomes NULL.

    A single non-numeric cell makes CSV inference type a whole column as
    text. Reading it with ``try_cast`` keeps the job running under ANSI mode,
    with the same result as a non-ANSI cast.
    """
    field = next((f for f in df.schema if f.name.lower() == value.lower()), None)  # as Spark resolves names
    col = F.col(value)
    if field is not None and isinstance(field.dataType, StringType):
        return col.try_cast("double")
    return col


def total(df: DataFrame, value: str = VALUE, out: str = TOTAL) -> DataFrame:
    """Exactly one row: the sum of all non-NULL ``value`` (NULL when there is none)."""
    return df.agg(F.sum(measure(df, value)).alias(out))


def total_by(df: DataFrame, key: str = KEY, value: str = VALUE, out: str = TOTAL) -> DataFrame:
    """One row per distinct ``key``: the sum of its non-NULL ``value``."""
    return df.groupBy(key).agg(F.sum(measure(df, value)).alias(out))


def mean_by(df: DataFrame, key: str = KEY, value: str = VALUE, out: str = MEAN) -> DataFrame:
    """One row per distinct ``key``: the unrounded mean of its non-NULL ``value``."""
    return df.groupBy(key).agg(F.avg(measure(df, value)).alias(out))


def total_and_mean_by(
    df: DataFrame,
    key: str = KEY,
    value: str = VALUE,
    total_out: str = TOTAL,
    mean_out: str = MEAN,
) -> DataFrame:
    """Both group results in one pass over the table, as :func:`total_by` and :func:`mean_by` give them."""
    m = measure(df, value)
    return df.groupBy(key).agg(F.sum(m).alias(total_out), F.avg(m).alias(mean_out))


def total_and_count_by(
    df: DataFrame, keys: list[str] | str = KEY, value: str = VALUE, out: str = TOTAL, count_out: str = "n_rows"
) -> DataFrame:
    """Per group: the sum of non-NULL ``value`` and the number of rows, NULL measures included."""
    return df.groupBy(keys).agg(F.sum(measure(df, value)).alias(out), F.count(F.lit(1)).alias(count_out))
