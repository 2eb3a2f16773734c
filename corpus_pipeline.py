"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and shard raw documents.

Each stage takes the previous stage's output and preserves its columns; the last stage adds
`shard` and `slot`. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemill.llm import decontamination, mixing, quality, sharding, simhash
from tablemill.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from tablemill.sources import scratch
from tablemill.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty text. Keep duplicates."""
    return quality.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table. Texts with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to weight sources (including null) 5, 2, 1 round-robin."""
    return mixing.mix_documents(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a `shard` by id and a unique `slot` within it."""
    return sharding.assign_shards(
        docs, sharding.build_uniform_tree(NUM_SHARDS), tie_break=["text"]
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared scratch directory, and is deleted
    once the next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch.Rolling() as checkpoint:
        for stage in upstream_stages:
            with scratch.scope(spark):
                docs = checkpoint.replace(stage(spark, docs, sf_dir))
        return scratch.materialize(final_stage(spark, docs, sf_dir))
