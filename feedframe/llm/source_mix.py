"""Mix sources to target weights along a training curriculum.

Each source has a schedule: its weight at evenly spaced points of the training run, linear in between.
The area under the schedule is the source's share of the mix. A source's documents form a stream in the
order of a hash, repeated if the share exceeds the source. The schedule's area up to a time says how many
tokens the run has asked of the source by then, so inverting it turns a document's place in the stream into
its training position. Sorting by position interleaves the sources as their schedules demand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.llm.tables import documents, stored, word_count

#: Tokens of the mix per token of the corpus, and the most often that a document may be read.
MIX_SIZE, MAX_REPEATS = 1.5, 2
#: Schedules given to the sources in turn: mean weights 3 (fading), 1 (steady) and 2 (growing).
CURRICULUM = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))
#: A source's stream is summed in 2 ** STREAM_BITS ranges of the hash, so a hot source spreads over many tasks.
STREAM_BITS = 12


def rotating_schedules(sources: DataFrame, schedules: tuple[tuple[float, ...], ...] = CURRICULUM) -> DataFrame:
    """(source, schedule): the schedules in turn over the sources by code point, the null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().withColumn(
        "schedule", F.element_at(F.array(*(F.array(*map(F.lit, s)) for s in schedules)), (place % len(schedules) + 1).cast("int"))
    )


def source_targets(sizes: DataFrame, mix_size: float = MIX_SIZE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size, schedule): words the mix takes from the source.

    Targets share ``mix_size`` times all words by weight. None exceeds ``max_repeats`` times its source; the
    excess goes to the others by weight. Sources are sorted by the level at which they run out; the level
    reached is the first that the sources still open can pay for.
    """
    n = F.size("schedule")
    inner = F.aggregate("schedule", F.lit(0.0), lambda a, w: a + w)
    weight = (inner - (F.element_at("schedule", 1) + F.element_at("schedule", -1)) / 2) / (n - 1)
    sizes = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * F.lit(float(mix_size))
    level = (wanted - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = sizes.withColumn("level", level).withColumn("place", F.row_number().over(by_level))
    open_sources = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("place", "level"))
    reached = F.min(open_sources).over(everything)["level"]
    target = F.least("most", F.coalesce(reached * F.col("weight"), F.col("most")))
    return levels.withColumn("target", target).select("source", "source_size", "schedule", "target")


def _position(demand: Column) -> Column:
    """Time in [0, 1] at which a schedule has asked for the part ``demand`` of its area."""
    # areas[i]: area under the schedule up to its point i
    steps = F.size("schedule") - 1
    area = demand * F.element_at("areas", -1)
    piece = F.greatest(F.lit(1), F.least(steps, F.size(F.filter("areas", lambda a: a <= area))))
    start, end = F.element_at("schedule", piece), F.element_at("schedule", piece + 1)
    rest = (area - F.element_at("areas", piece)) * steps
    root = start + F.sqrt(F.greatest(F.lit(0.0), start * start + 2 * (end - start) * rest))
    return (piece - 1 + F.when(root > 0, F.least(F.lit(1.0), 2 * rest / root)).otherwise(0.0)) / steps


def mix_sources(docs: DataFrame, schedules: DataFrame | None = None, mix_size: float = MIX_SIZE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: doc_id, source, row_hash, size, source_size, target, copies, taken and positions.

    ``positions`` holds the training position of each copy taken, between 0 and 1. Documents are taken whole,
    so a source misses its target by half a document at most. The order of the stream depends only on the
    rows, so reruns agree. A null text has size 0; a null source is a source; documents of size 0 are taken
    as their place in the stream says. ``schedules`` holds (source, schedule); a source without a row takes
    no part. An empty table gives an empty result. Other columns are ignored.
    """
    row_hash = F.xxhash64("doc_id", "text")
    rows = stored(docs.select("doc_id", "source", word_count().alias("size"), row_hash.alias("row_hash")), "mix-sizes")
    rows = rows.withColumn("slice", F.shiftrightunsigned("row_hash", 64 - STREAM_BITS))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    schedules = rotating_schedules(sizes) if schedules is None else schedules
    known = sizes.alias("s").join(schedules.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
    targets = source_targets(known.select("s.source", "source_size", "schedule"), mix_size, max_repeats)
    trapezoids = F.expr("transform(sequence(1, size(schedule)), i -> aggregate(sequence(1, i), 0D, (a, j) -> a + IF(j = 1, 0D, (schedule[j - 2] + schedule[j - 1]) / 2 / (size(schedule) - 1))))")
    targets = targets.withColumn("areas", trapezoids)

    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    starts = starts.alias("a").join(targets.alias("t"), F.col("a.source").eqNullSafe(F.col("t.source")))
    starts = starts.select("a.source", "slice", "slice_start", "source_size", "target", "schedule", "areas")
    same = F.col("r.source").eqNullSafe(F.col("a.source")) & (F.col("r.slice") == F.col("a.slice"))
    placed = rows.alias("r").join(starts.alias("a"), same).select("r.*", *(f"a.{c}" for c in starts.columns[2:]))

    in_slice = Window.partitionBy("source", "slice").orderBy("row_hash", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("slice_start") + F.sum("size").over(in_slice) - F.col("size") / 2
    placed = placed.withColumn("middle", middle)
    copies = F.floor((F.col("target") - F.col("middle")) / F.col("source_size")) + 1
    copies = F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_repeats), copies))).otherwise(1)
    placed = placed.withColumn("copies", copies.cast("int"))
    demand = lambda i: F.when(F.col("target") > 0, (F.col("middle") + i * F.col("source_size")) / F.col("target")).otherwise(0.0)
    positions = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda i: _position(demand(i))))
    return placed.select(
        "doc_id", "source", "row_hash", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
        F.coalesce(positions, F.array().cast("array<double>")).alias("positions"),
    )


def training_order(docs: DataFrame, **mix) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as it is taken, range-sorted by training position.

    Rows are matched by a hash of doc_id and text, so equal rows share one count of copies: that of the first.
    """
    plan = mix_sources(docs, **mix)
    numbered = Window.partitionBy("row_hash", "doc_id").orderBy("source")
    places = plan.withColumn("nth", F.row_number().over(numbered)).where("nth = 1 AND copies > 0")
    places = places.select(F.col("row_hash").alias("hash"), F.explode("positions").alias("position"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("hash"))
    return rows.join(places, "hash").orderBy("position", "hash").select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, in the order of the first training position."""
    mix = mix_sources(documents(spark, data_dir)).withColumn("position", F.try_element_at("positions", F.lit(1)))
    return mix.orderBy(F.col("position").asc_nulls_last(), "row_hash").select("doc_id", "size", "source_size", "target", "taken", "position", "positions")
