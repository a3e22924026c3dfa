"""Drop lines that many documents share, counting them in levelled sorted runs.

The corpus arrives in batches. A run is a Parquet table of line hashes in sorted order, with the number of
documents that hold the line and, for its first sighting, the document that keeps it. Each batch is merged
against the stored runs (an anti join finds the lines they lack) and then added as a run of level 0. When a
level holds ``fan_out`` runs they are compacted into one run of the next level, so a batch never rewrites
the whole store and the number of runs stays logarithmic.

Batches go from the largest doc_id to the smallest, so the first sighting is the document that keeps the line. Only a
first sighting names its document: the anti join decides which line stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.tables import WHITE_SPACE, ascii_lower, cut_points, documents, look_up, stored, text_or_empty

#: Shorter lines are never dropped, nor are lines of fewer documents.
MIN_CHARS, MIN_DOCUMENTS = 40, 5
#: The corpus is added in so many batches; a level is compacted when it holds so many runs.
BATCHES, FAN_OUT = 4, 2
#: A line that makes up more than this share of all lines is looked up by a broadcast, so there are at most so many.
COMMON_SHARE = 1 / 1000

HASH = ["line_hash", "line_check"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: the text without outer white space, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def _hashes(key: str) -> list[Column]:
    """Two hashes: 128 bits keep different lines apart at any corpus size."""
    return [F.xxhash64(key).alias(HASH[0]), F.xxhash64(F.lit("check"), key).alias(HASH[1])]


class LineRuns:
    """The store: levels of sorted runs (line_hash, line_check, n_docs, keeper)."""

    def __init__(self, fan_out: int = FAN_OUT):
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, batch: DataFrame) -> None:
        """Add distinct (line_hash, line_check, doc_id) rows whose doc_id lie below all earlier ones."""
        counts = batch.groupBy(HASH).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        if known := self.runs():
            seen = reduce(DataFrame.unionByName, known).where("keeper IS NOT NULL").select(HASH)
            first = counts.join(seen, HASH, "left_anti")
            again = counts.join(seen, HASH, "left_semi").withColumn("keeper", F.lit(None).cast("long"))
            counts = first.unionByName(again)
        self._store(counts, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(stored(run.repartition(*HASH).sortWithinPartitions(HASH), f"line-run-{level}"))
        if len(self.levels[level]) == self.fan_out:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._store(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        # of all sightings just one, the first, has a keeper
        return reduce(DataFrame.unionByName, runs).groupBy(HASH).agg(F.sum("n_docs").alias("n_docs"), F.min("keeper").alias("keeper"))

    def shared_by(self, min_documents: int) -> DataFrame:
        """(line_hash, line_check, n_docs, keeper) of the lines that at least ``min_documents`` documents hold."""
        return self._merged(self.runs()).where(F.col("n_docs") >= min_documents)


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES, fan_out: int = FAN_OUT) -> DataFrame:
    """``row`` (the whole row of ``docs``), ``kept`` (its text without shared lines), n_lines and n_dropped.

    A line of at least ``min_chars`` characters that at least ``min_documents`` documents hold stays only in the
    document with the largest doc_id; there, and everywhere else, repeats within a document follow their first
    line. A null or empty text is one empty line. Rows with the same doc_id count as one document; rows
    without a doc_id are neither counted nor changed. An empty table gives an empty result.
    """
    all_lines = F.split(text_or_empty(), "\n")
    version = F.xxhash64("text").alias("version")  # rows with the same doc_id may have different texts
    batch = F.lit(0)
    for cut in cut_points(docs, "doc_id", batches):
        batch = batch + (F.col("doc_id") <= F.lit(cut)).cast("int")
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", version, batch.alias("batch"), F.posexplode(all_lines).alias("place", "line"))
    lines = lines.withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= min_chars)
    lines = stored(lines.select(*_hashes("line"), "doc_id", "version", "place", "batch"), "lines", partition_by="batch")
    runs = LineRuns(fan_out)
    for i in range(batches):
        runs.add(lines.where(F.col("batch") == i).select(*HASH, "doc_id").distinct())

    by_hash = lambda df: df.withColumn("hash", F.struct(*HASH)).drop(*HASH)
    shared = stored(by_hash(runs.shared_by(min_documents)), "shared-lines")
    extra = look_up(by_hash(lines), shared, "hash", F.col("n_docs") > lines.count() * COMMON_SHARE).where("doc_id <> keeper")
    extra = extra.groupBy("doc_id", "version").agg(F.collect_set("place").alias("extra"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", version).join(extra, ["doc_id", "version"], "left")
    n_lines, dropped = F.size(all_lines), F.coalesce(F.size("extra"), F.lit(0))
    stay = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col("extra"))
    kept = F.when(F.col("extra").isNull(), text_or_empty()).otherwise(F.array_join(_lines_at(all_lines, stay), "\n"))
    return rows.select("row", kept.alias("kept"), n_lines.cast("long").alias("n_lines"), dropped.cast("long").alias("n_dropped"))


def _lines_at(lines: Column, places: Column) -> Column:
    """The lines at ``places``; both are worked out once per text, not once per line."""
    both = F.transform(F.array(F.struct(lines.alias("lines"), places.alias("places"))), lambda x: F.transform(x["places"], lambda i: F.get(x["lines"], i)))
    return F.get(both, F.lit(0))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many are dropped, and a digest of the text that stays."""
    rows = drop_shared_lines(documents(spark, data_dir))
    digest = F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    return rows.select("row.doc_id", "n_lines", "n_dropped", digest)
