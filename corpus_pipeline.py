"""From raw documents to training shards in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one
before kept. ``run`` stores the result of every stage in the shared folder
and reads it back, so a stage never repeats the work of another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetstar.llm import decontamination, line_quality, mixing, sharding, simhash
from sheetstar.llm.jobs import BIT_BUDGET, SHARDS, SHINGLE, weight_of_source
from sheetstar.llm.tables import written
from sheetstar.session import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove bad lines, and documents that are mostly bad lines."""
    return line_quality.keep_clean(docs, "text", "n_chars").select(COLUMNS)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_each(docs, shingle=SHINGLE, budget=BIT_BUDGET).select(COLUMNS)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark")).select(COLUMNS)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    mixed = mixing.mix_sources(sized, "source", "size", ["doc_id", "size"], weight_of_source, shards=SHARDS)
    return mixed.withColumn("draw", F.explode("draws")).select(COLUMNS)


def shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and its place there."""
    placed = sharding.assign_shards(docs, "doc_id", SHARDS)
    return sharding.number_slots(placed, "shard", ["doc_id"], SHARDS).select(*COLUMNS, "shard", "slot")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("mixing sources to target weights", source_mixing),
    ("sharding", shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents stored in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
