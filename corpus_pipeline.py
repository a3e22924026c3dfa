"""Turn the documents table into packed training sequences, one stored stage after another.

Low-quality documents go first, then lines that many documents share, then near-duplicates. The rest is mixed by
source along a curriculum and packed. Each stage's output is written as Parquet and read back, so a stopped run loses
one stage at most and every stage can be inspected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm import line_dedup, packing, quality_rules, simhash, source_mix
from feedframe.llm.tables import documents, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs learned from the labels table."""
    return quality_rules.judge(quality_rules.measure(docs), spark.read.parquet(f"{sf_dir}/labels.parquet")).where("kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; n_chars follows the text."""
    rows = line_dedup.drop_shared_lines(docs)
    edited = F.col("row").withField("text", F.col("kept")).withField("n_chars", F.char_length("kept").cast(docs.schema["n_chars"].dataType))
    return rows.select(F.when(F.col("n_dropped") > 0, edited).otherwise(F.col("row")).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in the order of training."""
    return source_mix.training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the last one's result."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
