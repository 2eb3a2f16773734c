"""An exact unigram model with additive smoothing, used as the baseline for approximate models.

The vocabulary grows with the corpus, so it is kept as a DataFrame. The most frequent tokens are
broadcast, up to a size limit, and looked up map-side. Only the remaining tokens are joined, so the
shuffle is small and has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.frames import (
    left_join_results,
    materialize_and_cleanup,
    unused_column_name,
)
from tablemill.llm.tokens import TokenBatch, sum_by_text, tokenize
from tablemill.operators.joins import skew_aware_join

_LOOKUP_RESULT_SCHEMA = (
    "n_tokens bigint, known bigint, log_sum double, rest array<binary>"
)

# Per-token overhead in the broadcast table: an offset and a count.
_ENTRY_BYTES = 12


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return each distinct `token` (binary) with its `count` across all documents."""
    partial_counts = documents.select("text").mapInArrow(
        _count_batch_tokens, "token binary, count bigint"
    )
    return materialize_and_cleanup(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def score_unigrams(
    documents: DataFrame,
    counts: DataFrame,
    alpha: float = 0.1,
    broadcast_bytes: int = 1 << 23,
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known`, `train_tokens` and `base_score`.

    The score is the sum of log10((c + alpha) / (N + alpha * (V + 1))) over the text's tokens, where
    c is a token's count, N the total of `counts` and V the vocabulary size. A null or empty text
    has only the end-of-text token. Each row is scored on its text alone, so ids may be duplicated
    or null. `broadcast_bytes` affects the execution plan, never the result.
    """
    total_tokens, vocab_size, frequent_tokens = _collect_frequent_tokens(
        counts, broadcast_bytes
    )
    broadcast_tokens = documents.sparkSession.sparkContext.broadcast(frequent_tokens)

    @F.arrow_udf(_LOOKUP_RESULT_SCHEMA)
    def look_up_frequent(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _lookup_frequent_tokens(token_batch, broadcast_tokens.value, alpha)
                for token_batch in tokenize(texts)
            ]
        )

    lookup_col_name = unused_column_name(documents)
    lookup_with_row_id = look_up_frequent("text").withField(
        "row", F.monotonically_increasing_id()
    )
    materialized = materialize_and_cleanup(
        documents.withColumn(lookup_col_name, lookup_with_row_id).drop("text")
    )
    lookup = F.col(lookup_col_name)
    rare_tokens = materialized.select(
        lookup["row"].alias("row"), F.explode(lookup["rest"]).alias("token")
    )
    rare_col_name = unused_column_name(materialized)
    aggregates = F.struct(
        F.count("count").alias("known"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + alpha)).alias("log_sum"),
    )
    rare_scores = (
        skew_aware_join(rare_tokens, counts, "token")
        .groupBy("row")
        .agg(aggregates.alias(rare_col_name))
    )
    n_known, log_sum = (
        lookup[field] + F.coalesce(F.col(rare_col_name)[field], F.lit(0))
        for field in ("known", "log_sum")
    )
    scores = {
        "n_tokens": lookup["n_tokens"],
        "n_known": n_known,
        "train_tokens": F.lit(total_tokens).cast("bigint"),
        "base_score": log_sum
        - lookup["n_tokens"] * F.log10(F.lit(total_tokens + alpha * (vocab_size + 1))),
    }
    return (
        left_join_results(materialized, rare_scores, {"row": lookup["row"]})
        .withColumns(scores)
        .drop(lookup_col_name, rare_col_name)
    )


def _collect_frequent_tokens(
    counts: DataFrame, max_bytes: int
) -> tuple[int, int, pa.Table]:
    """Return the total count, vocabulary size, and top frequency buckets that fit in `max_bytes`."""
    # Four buckets per doubling of the count, so at most 252 are collected.
    bucket = F.floor(4 * F.log2("count"))
    bucket_stats = counts.groupBy(bucket.alias("band")).agg(
        F.sum("count").alias("total"),
        F.count("*").alias("distinct"),
        F.sum(F.length("token") + _ENTRY_BYTES).alias("size"),
    )
    sorted_buckets = sorted(bucket_stats.collect(), reverse=True)
    cumulative_sizes = np.cumsum([row.size for row in sorted_buckets])
    selected_buckets = [
        row.band
        for row, size in zip(sorted_buckets, cumulative_sizes)
        if size <= max_bytes
    ]
    frequent_tokens = (
        counts.filter(bucket.isin(selected_buckets)).toArrow().combine_chunks()
    )
    return (
        sum(row.total for row in sorted_buckets),
        sum(row.distinct for row in sorted_buckets),
        frequent_tokens,
    )


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for token_batch in tokenize(batch["text"]):
            yield pa.record_batch(
                {
                    "token": token_batch.vocabulary,
                    "count": np.bincount(token_batch.indices),
                }
            )


def _lookup_frequent_tokens(
    tokens: TokenBatch, frequent_tokens: pa.Table, alpha: float
) -> pa.Array:
    # The hash table is rebuilt for every batch, so build it from the batch's smaller vocabulary.
    vocab_indices = pc.index_in(frequent_tokens["token"], tokens.vocabulary)
    counts = np.zeros(len(tokens.vocabulary), np.int64)
    counts[vocab_indices.drop_null().to_numpy()] = (
        frequent_tokens["count"].filter(vocab_indices.is_valid()).to_numpy()
    )
    is_found = (counts > 0)[tokens.indices]
    log_counts = np.where(counts > 0, np.log10(counts + alpha), 0)[tokens.indices]
    n_known = sum_by_text(is_found.astype(np.int64), tokens.lengths)
    unmatched_tokens = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(tokens.lengths - n_known)).astype(np.int32),
        tokens.vocabulary.take(tokens.indices[~is_found]),
    )
    return pa.StructArray.from_arrays(
        [
            tokens.lengths,
            n_known,
            sum_by_text(log_counts, tokens.lengths),
            unmatched_tokens,
        ],
        ["n_tokens", "known", "log_sum", "rest"],
    )
