"""Table-to-table steps of a job, chosen by name or given as a callable.

The named steps are ``sum`` (one-row total), ``groupby`` (total per group,
not a count), ``sort`` (ascending by the measure) and ``groupby_avg`` (mean per
group). The name is lower-cased but neither trimmed nor split, so ``SUM``
selects the total while ``sum,sort`` and `` sum`` are unknown. An unknown name
hands the table on unchanged and logs a notice; the empty name is silent.
A callable is the caller's own step and is applied with ``df.transform``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedframe.operators.aggregates import KEY, MEAN, TOTAL, VALUE, mean_by, total, total_by
from feedframe.operators.ordering import sort_by

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# The transformation names a job accepts, lower case.
NAMED_TRANSFORMS = ("sum", "groupby", "sort", "groupby_avg")


def passthrough(df: DataFrame) -> DataFrame:
    """The table unchanged: a job without a transformation converts formats only."""
    return df


def named_transform(
    name: str | None,
    *,
    key: str = KEY,
    value: str = VALUE,
    total_out: str = TOTAL,
    mean_out: str = MEAN,
) -> Transform:
    """The step a name selects; see the module notes for the naming rules."""
    chosen = (name or "").lower()
    if chosen == "sum":
        return lambda df: total(df, value, total_out)
    if chosen == "groupby":
        return lambda df: total_by(df, key, value, total_out)
    if chosen == "sort":
        return lambda df: sort_by(df, value)
    if chosen == "groupby_avg":
        return lambda df: mean_by(df, key, value, mean_out)
    if chosen:
        log.warning("unknown transformation %r: the table is passed through unchanged", name)
    return passthrough


def apply_transform(
    df: DataFrame,
    step: str | Transform | None,
    *,
    key: str = KEY,
    value: str = VALUE,
) -> DataFrame:
    """Apply a named step or the caller's own callable to ``df``."""
    if callable(step):
        return df.transform(step)
    return df.transform(named_transform(step, key=key, value=value))
