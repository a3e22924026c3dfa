"""Reject low-quality documents with cutoffs whose false rejections are bounded.

Each document has a strain: how far its worst measure (symbols, word length, repeated lines, repeated words)
goes, relative to the usual limit of that measure. A stratum (a language) rejects what strains its cutoff.
Labelled documents choose the cutoff. Going from lenient to strict, a cutoff is certified while the exact
binomial (Clopper-Pearson) upper bound on the share of good documents it rejects stays within the allowed
risk. The walk ends at the first failure, so testing many cutoffs costs no confidence; the error rate is
divided by the number of strata (Bonferroni), so all strata hold together. Among the certified cutoffs the one
that best separates bad from good documents is used. A stratum with too few labels to certify anything rejects
nothing beyond the base rules, so the bound holds in every stratum.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.tables import WHITE_SPACE, documents, stored

#: Base rules: fewest words, and the largest share of repeated words in percent.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
SYMBOLS = "#*$%&|<>"
#: Usual limits: symbols per character of words, characters per word, repeated lines per line, repeated words per word.
LIMITS = {"symbols": 0.1, "word_length": 10.0, "lines": 0.3, "repeats": 0.3}
#: Cutoffs tried, in multiples of the usual limits, from lenient to strict.
CUTOFFS = [round(3.0 - 0.1 * i, 1) for i in range(26)]
#: Largest share of a stratum's good documents that may be rejected, and the chance that this fails anywhere.
MAX_FALSE_REJECTION, ERROR_RATE = 0.02, 0.05
#: Losing a share of the good documents is as bad as keeping so many times that share of the bad ones.
FALSE_COST = 10

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 2_000_000:  # keeps the product below within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    repeated = np.zeros(len(words), bool)
    starts = np.concatenate([order[1:][equal], order[:-1][equal]])
    for i in range(3):
        repeated[starts + i] = True
    return int(repeated.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts of one text, in the order n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def _count_texts(texts: pa.Array) -> pa.Array:
    columns = zip(*(count_text(x.as_py()) for x in texts), strict=True) if len(texts) else [[]] * len(_COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _COUNTS)


def measure(docs: DataFrame) -> DataFrame:
    """``row`` (the whole row of ``docs``), doc_id, stratum, the counts, base_failed and strain."""
    # as deterministic, Spark would count each text twice: for the filters on the counts and for the rows they keep
    counts = F.arrow_udf(_count_texts, ", ".join(f"{c} long" for c in _COUNTS)).asNondeterministic()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.col("lang").alias("stratum"), counts("text").alias("c"))
    rows = rows.select("row", "doc_id", "stratum", "c.*")
    over = lambda part, whole, limit: F.col(part) / F.greatest(F.col(whole), F.lit(1)) / LIMITS[limit]
    strain = F.greatest(
        over("n_symbols", "word_chars", "symbols"), over("word_chars", "n_words", "word_length"),
        over("n_dup_lines", "n_lines", "lines"), over("n_repeat_words", "n_words", "repeats"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumns({"base_failed": failed, "strain": strain})


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(at most ``k`` successes in ``n`` trials of chance ``p``), exact; for k below the mean."""
    if k >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term
    while k > 0 and term > total * 1e-16:
        term *= k / (n - k + 1) * (1 - p) / p
        total, k = total + term, k - 1
    return min(1.0, total)


def choose_cutoff(good: int, bad: int, good_rejected: list[int], bad_rejected: list[int], risk: float, error: float) -> float | None:
    """The certified cutoff that separates best, the most lenient of equals; None if none is certified or useful."""
    best, chosen = 0.0, None
    for cutoff, false, true in zip(CUTOFFS, good_rejected, bad_rejected, strict=True):
        # the upper confidence bound is within the risk just when so few rejections would be this unlikely at the risk
        if false >= risk * good or binomial_tail(false, good, risk) > error:
            break
        gain = true / max(bad, 1) - FALSE_COST * false / max(good, 1)
        if gain > best:
            best, chosen = gain, cutoff
    return chosen


def fit_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = MAX_FALSE_REJECTION, error: float = ERROR_RATE) -> DataFrame:
    """(stratum, cutoff) from all labelled documents that pass the base rules; cutoff is null where nothing is rejected.

    ``labels`` holds (doc_id, quality). A document labelled twice counts by its lowest label; null labels don't count.
    """
    verdicts = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality IS NOT NULL")
    known = measured.where("NOT base_failed").select("doc_id", "stratum", "strain").join(verdicts, "doc_id")
    good, strain = F.col("quality") > 0, F.col("strain")
    names = ["good", "bad", *(f"{kind}_{i}" for kind in ("good", "bad") for i in range(len(CUTOFFS)))]
    rejected = [F.count_if(kind & (strain > c)) for kind in (good, ~good) for c in CUTOFFS]
    counts = known.groupBy("stratum").agg(*(c.alias(n) for c, n in zip([F.count_if(good), F.count_if(~good), *rejected], names, strict=True)))
    counts = stored(counts, "label-counts")
    share = error / max(1, counts.count())
    listed = lambda kind: F.array(*(f"{kind}_{i}" for i in range(len(CUTOFFS))))

    @F.pandas_udf("double")
    def cutoff(good: pd.Series, bad: pd.Series, good_rejected: pd.Series, bad_rejected: pd.Series) -> pd.Series:
        rows = zip(good, bad, good_rejected, bad_rejected, strict=True)
        return pd.Series([choose_cutoff(*row, risk, share) for row in rows], dtype="float64")

    return counts.select("stratum", cutoff("good", "bad", listed("good"), listed("bad")).alias("cutoff"))


def judge(measured: DataFrame, labels: DataFrame, risk: float = MAX_FALSE_REJECTION, error: float = ERROR_RATE) -> DataFrame:
    """``measured`` with ``cutoff`` and ``kept``: false for documents that fail a base rule or strain the cutoff.

    A null or empty text has no words and fails. A null language is a stratum. An empty table gives an empty result.
    """
    cutoffs = fit_cutoffs(measured, labels, risk, error).select(F.col("stratum").alias("of"), "cutoff")
    rows = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").drop("of")
    strained = F.coalesce(F.col("strain") > F.when(~F.isnan("cutoff"), F.col("cutoff")), F.lit(False))
    return rows.withColumn("kept", ~F.col("base_failed") & ~strained)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of every document."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    measured = stored(measure(documents(spark, data_dir)).drop("row"), "text-counts")
    columns = ["doc_id", *(c for c in _COUNTS if c != "n_lines"), "base_failed", "kept", "strain", "cutoff"]
    return judge(measured, labels).select(columns)
