"""Corpus processing jobs. Each applies one operator to a full table in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.llm import (
    decontamination,
    language_id,
    language_model,
    mixing,
    quality,
    repeats,
    sharding,
    simhash,
    unigrams,
    warc,
)
from tablemill.llm.batches import utf8_bytes
from tablemill.sources.tables import read_table

NUM_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    flagged_df = decontamination.flag_contaminated(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "leaked_items", "containment")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(_read_documents(spark, folder))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight shards by id, and report its shard if a ninth is added.

    Eight shards fill two regions, so the ninth starts a third and rows move only to the new shard.
    """
    sized_df = _read_documents(spark, folder).select(
        "doc_id",
        (F.length(utf8_bytes()).cast("bigint") + 1).alias("size"),
        F.crc32(utf8_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.build_uniform_tree(NUM_SHARDS + 1)
    )
    tree = sharding.build_uniform_tree(NUM_SHARDS)
    assigned_df = sharding.assign_shards(
        sized_df, tree, tie_break=["size", "text_crc32"]
    )
    return assigned_df.withColumn("grown_shard", grown_shard)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a Bloom filter bigram model and an exact unigram baseline.

    Both models are trained on 90% of the documents.
    """
    documents = _read_documents(spark, folder).select(
        "doc_id", _is_held_out(10), "text"
    )
    train_df = documents.filter("NOT held_out")
    token_counts = unigrams.count_tokens(train_df)
    scored_df = language_model.score_documents(
        documents, language_model.train_model(train_df)
    )
    return unigrams.score_unigrams(scored_df, token_counts).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document adds to a mix with round-robin source weights 5, 2, 1."""
    documents = _read_documents(spark, folder)
    plan_df = mixing.plan_mix(
        documents, mixing.assign_round_robin_weights(documents, SOURCE_WEIGHTS)
    )
    sampled_words = F.col("size") * F.col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules to each document and report its basic metrics.

    `base_failed` flags documents that are too short or too repetitive, regardless of other rules.
    """
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    results_df = quality.apply_quality_rules(
        _read_documents(spark, folder), measures=metric_names
    )
    return results_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes and spans removed per document by deduplicating 200-byte substrings."""
    n_bytes = F.length(utf8_bytes()).cast("bigint")
    return repeats.remove_duplicate_substrings(_read_documents(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents.

    `rejected` flags texts that are too far from the nearest centroid for a reliable prediction.
    """
    documents = _read_documents(spark, folder).select(
        "doc_id", _is_held_out(5), "text", "lang"
    )
    model = language_id.fit_centroids(documents.filter("NOT held_out"))
    return language_id.identify_languages(documents, model).select(
        "doc_id",
        "held_out",
        F.col("nearest").alias("lang_pred"),
        "score",
        (F.col("language") == language_id.UNDETERMINED).alias("rejected"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _is_held_out(num_folds: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(0)
        .alias("held_out")
    )
