"""Benchmark decontamination by size-partitioned MinHash containment search.

A test item has leaked into a document if the document contains most of the item's word shingles.
Jaccard similarity is tiny for long documents, so the search estimates containment instead (Broder,
1997), with the items partitioned by size as in LSH Ensemble (Zhu et al., VLDB 2016):

1. An item's signature is its k smallest shingle hashes. Each partition derives k from its upper
   size bound, so that k exceeds the number of shingles a leaked item of that size may be missing.
2. A document's sketch is all its hashes up to the largest in any signature, so it grows with the
   document. A pair is a candidate if the sketch is missing no more signature hashes than the
   threshold allows. The choice of k guarantees no false negatives.
3. Candidates are verified by counting exact string matches of the item's shingles in the document.

Only built-in functions are used, and documents are not shuffled as long as the benchmark is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.llm.frames import (
    IDENTITY_COLUMNS,
    left_join_results,
    broadcast_if_small,
    select_with_identity,
    materialize_and_cleanup,
    unused_column_name,
)
from tablemill.operators.joins import skew_aware_join

# Words are lowercased runs of letters, marks and digits, so matching ignores case and punctuation.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Minimum signature hashes a candidate must match, unless its item has fewer shingles.
_MIN_SIGNATURE_MATCHES = 2

# A shingle shared by more items than this is treated as a question template. It ranks last for
# signatures, because it would pair all those items with every document containing the phrase.
_TEMPLATE_ITEM_THRESHOLD = 8

_MAX_BROADCAST_ROWS = 1_000_000


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    broadcast_rows: int = _MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Find pairs of document and benchmark item (`item_id`, `text`) with containment >= `threshold`.

    Returns the document's `IDENTITY_COLUMNS` and `doc_id`, the `item_id`, and `containment`: the
    fraction of the item's distinct shingles found in the document. An item with fewer than
    `shingle_words` words is a single shingle, matching any document that has those words
    consecutively. Null texts and texts with no words never match. Both inputs are deduplicated on
    id and text, and a null id is treated as a regular value. Tables of hashes and ids are
    broadcast if they have at most `broadcast_rows` rows, and shuffled otherwise.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    item_shingles = _build_item_shingles(benchmark, shingle_words, threshold)
    widths = sorted(item_shingles.agg(F.collect_set("width")).first()[0]) or [
        shingle_words
    ]
    texts = select_with_identity(documents, "doc_id", "text")
    candidates = materialize_and_cleanup(
        _candidates(texts, item_shingles, widths, broadcast_rows)
    )

    candidate_keys = broadcast_if_small(
        candidates.select(*IDENTITY_COLUMNS), broadcast_rows
    )
    item_hashes = broadcast_if_small(item_shingles.select("hash"), broadcast_rows)
    doc_shingles = _explode_shingles(
        texts.join(candidate_keys, IDENTITY_COLUMNS, "semi"), widths
    )
    matched_shingles = (
        skew_aware_join(doc_shingles, item_hashes, "hash", "semi")
        .drop("hash")
        .distinct()
    )
    return (
        skew_aware_join(candidates, item_shingles, "item", "inner")
        .join(matched_shingles, [*IDENTITY_COLUMNS, "shingle"])
        .groupBy(*IDENTITY_COLUMNS, "doc_id", "item", "item_id", "size")
        .agg((F.count("*") / F.col("size")).alias("containment"))
        .filter(F.col("containment") >= threshold)
        .drop("item", "size")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Add a `contaminated` flag, the `leaked_items` count and the maximum `containment`.

    Clean documents get false, 0 and 0. See `find_leaks` for options and edge cases.
    """
    summary = _summarize_leaks_by_document(documents, benchmark, options)
    return left_join_results(documents, summary).withColumns(
        {
            "contaminated": F.isnotnull("leaked_items"),
            "leaked_items": F.coalesce("leaked_items", F.lit(0)),
            "containment": F.coalesce("containment", F.lit(0.0)),
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop documents matched by `find_leaks`. Other rows, including duplicates, are unchanged."""
    temp_col = unused_column_name(documents)
    leaks = _summarize_leaks_by_document(documents, benchmark, options)
    flagged = left_join_results(
        documents,
        leaks.select(*IDENTITY_COLUMNS, F.col("leaked_items").alias(temp_col)),
    )
    return flagged.filter(F.isnull(temp_col)).drop(temp_col)


def _summarize_leaks_by_document(
    documents: DataFrame, benchmark: DataFrame, options: dict
) -> DataFrame:
    summary = (
        find_leaks(documents, benchmark, **options)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.count("*").alias("leaked_items"),
            F.max("containment").alias("containment"),
        )
    )
    return broadcast_if_small(
        materialize_and_cleanup(summary),
        options.get("broadcast_rows", _MAX_BROADCAST_ROWS),
    )


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode `text` into one row per `shingle`, with its `hash`, for each of the `widths`."""
    num_words, width = F.size("words"), F.col("width")
    starts = F.when(
        num_words > 0, F.sequence(F.lit(0), F.greatest(num_words - width, F.lit(0)))
    )
    words = [
        F.when(width > offset, F.get("words", F.col("start") + offset))
        for offset in range(max(widths))
    ]
    return (
        texts.withColumn(
            "words", F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
        )
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("start", F.explode(starts))
        .withColumns({"hash": F.xxhash64(*words), "shingle": F.concat_ws(" ", *words)})
        .drop("text", "words", "width", "start")
    )


def _max_missing_shingles(size: Column, threshold: float) -> Column:
    """Return how many shingles a leaked item may be missing. The epsilon biases rounding upward."""
    return F.floor(size * (1 - threshold) + 1e-6)


def _build_item_shingles(
    benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return each item's distinct shingles with the item `size`, `width` and `in_signature` flag."""
    keyed_items = benchmark.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", "text"
    )
    shingles = _explode_shingles(keyed_items, [width]).distinct()
    templates = (
        shingles.groupBy("hash")
        .count()
        .filter(F.col("count") > _TEMPLATE_ITEM_THRESHOLD)
    )
    item_window = Window.partitionBy("item")
    rank = F.row_number().over(item_window.orderBy(F.asc_nulls_first("count"), "hash"))
    partition_bound = F.pow(2, F.ceil(F.log2("size")))
    return materialize_and_cleanup(
        skew_aware_join(shingles, templates, "hash")
        .withColumns({"size": F.count("*").over(item_window), "rank": rank})
        .withColumn(
            "k",
            F.least(
                "size",
                _max_missing_shingles(partition_bound, threshold)
                + _MIN_SIGNATURE_MATCHES,
            ),
        )
        .withColumn("in_signature", F.col("rank") <= F.col("k"))
        .withColumn(
            "min_matches", F.col("k") - _max_missing_shingles(F.col("size"), threshold)
        )
        .withColumn("width", F.size(F.split("shingle", " ")))
        .drop("count", "k")
    )


def _candidates(
    texts: DataFrame, item_shingles: DataFrame, widths: list[int], broadcast_rows: int
) -> DataFrame:
    signatures = item_shingles.filter("in_signature").select(
        "hash", "item", "rank", "min_matches"
    )
    max_hash = signatures.agg(F.max("hash")).first()[0]
    sketches = _explode_shingles(texts, widths).filter(F.col("hash") <= F.lit(max_hash))
    return (
        sketches.join(broadcast_if_small(signatures, broadcast_rows), "hash")
        .groupBy(*IDENTITY_COLUMNS, "item", "min_matches")
        .agg(F.count_distinct("rank").alias("matches"))
        .filter("matches >= min_matches")
        .select(*IDENTITY_COLUMNS, "item")
    )
