"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard the documents table.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps.
Its result is stored before the next stage reads it, so a lost executor costs no
more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import benchmark_overlap, near_duplicates, quality_rules, shard_placement, source_mixing
from salesmart.llm.frames import spare_name
from salesmart.llm.jobs import SHARDS
from salesmart.sources.tables import checkpoint_root, read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base checks and the rules learned from the labels."""
    rules = quality_rules.fit_rules(docs, read_table(spark, tables_dir, "labels"))
    return quality_rules.keep_good(docs, rules)


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def benchmark_removed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = spare_name(docs, "_leaked_items")
    flagged = benchmark_overlap.with_leaked_items(docs, read_table(spark, tables_dir, "benchmark"), column=leaks)
    return flagged.where(F.size(leaks) == 0).drop(leaks)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated to their sources' target weights, in random order."""
    rates = source_mixing.repetition_rates(docs, source_mixing.tempered_weights(docs))
    copy = spare_name(docs, "_copy")
    return source_mixing.mix_sources(docs, rates, copy_column=copy).drop(copy)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the shard each belongs to."""
    return shard_placement.place_documents(docs, SHARDS)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates_removed),
    ("benchmark decontamination", benchmark_removed),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; stage results are stored beside the session's checkpoints."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
