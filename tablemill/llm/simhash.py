"""Near-duplicate detection with SimHash (Charikar, 2002) and a byte-position inverted index.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d byte positions. The index
maps each (position, byte) to a posting list of fingerprints. Pairs that share at least that many
posting lists become candidates and are verified by exact Hamming distance.

A global index would have only 2,048 posting lists, so it is partitioned into LSH buckets (cells)
whose members agree on a bit mask. The masks guarantee that every near-duplicate pair shares at
least one bucket. Oversized buckets are split recursively by the same pigeonhole argument, and each
task emits only enough edges to connect the components it finds. This avoids enumerating all pairs
in a large cluster of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.llm.batches import (
    make_row_udf,
    indices_within_runs,
    chunk_ranges,
    find_run_bounds,
    utf8_bytes,
)
from tablemill.llm.frames import (
    IDENTITY_COLUMNS,
    left_join_results,
    select_with_identity,
    identity_exprs,
    materialize_and_cleanup,
    unused_column_name,
)
from tablemill.operators.components import (
    connected_components,
    label_components_by_min_node,
)
from tablemill.operators.joins import skew_aware_join

_FINGERPRINT_BYTES = 8

# Chunk sizes that bound per-task memory usage.
_SHINGLES_PER_CHUNK = 1 << 16
_PAIRS_PER_CHUNK = 1 << 18


def simhash_fingerprint(column: str = "text", shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a text column as a bigint.

    A bit is set if it is set in the XXH64 hash (seed 42) of more than half the shingles, counting
    duplicates. Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer
    than `shingle_words` words forms a single shingle; null or blank text has fingerprint zero.
    """
    return make_row_udf(partial(_compute_simhash, width=shingle_words), "bigint")(
        utf8_bytes(column)
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 512,
) -> DataFrame:
    """Return `IDENTITY_COLUMNS`, `doc_id`, `fingerprint` and `component_id` for each input row.

    `component_id` is the smallest `doc_id` reachable through fingerprints at most `max_distance`
    bits apart, and `is_first` flags the document with that id. Null ids sort last, so
    `component_id` is null only if every id in the group is null. All null and blank texts belong to
    one group, and duplicate input rows produce duplicate output rows. `cell_size`, the maximum LSH
    bucket size, affects the query plan but not the result.
    """
    fingerprints = materialize_and_cleanup(
        select_with_identity(
            documents,
            "doc_id",
            simhash_fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    nodes = materialize_and_cleanup(fingerprints.select("fingerprint").distinct())
    edges = find_near_duplicate_edges(nodes, max_distance, cell_size)
    components = connected_components(nodes.toDF("node"), edges).toDF(
        "fingerprint", "leader"
    )
    labeled_df = materialize_and_cleanup(
        skew_aware_join(fingerprints, components, "fingerprint")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "variant")
    representatives = labeled_df.groupBy("leader").agg(F.min(sort_key).alias("first"))
    return skew_aware_join(labeled_df, representatives, "leader").select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest id."""
    temp_col = unused_column_name(documents)
    representatives = find_near_duplicate_groups(documents, **options).filter(
        "is_first"
    )
    row_counts = materialize_and_cleanup(
        representatives.groupBy(*IDENTITY_COLUMNS).agg(F.count("*").alias(temp_col))
    )
    deduplicated_df = left_join_results(documents, row_counts).filter(
        F.isnotnull(temp_col)
    )
    # A second shuffle is only needed to deduplicate rows with the same id and text.
    if not row_counts.filter(F.col(temp_col) > 1).isEmpty():
        identity_window = Window.partitionBy(*identity_exprs().values()).orderBy(
            temp_col
        )
        deduplicated_df = deduplicated_df.withColumn(
            temp_col, F.row_number().over(identity_window)
        ).filter(F.col(temp_col) == 1)
    return deduplicated_df.drop(temp_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, cell_size: int = 512
) -> DataFrame:
    """Return edges (`source`, `target`) between distinct fingerprints.

    The edges give the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES or cell_size < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 7, and cell_size at least 2 ** max_distance"
        )
    buckets = (
        _assign_lsh_buckets(fingerprints, max_distance, cell_size)
        .groupBy("mask", "cell")
        .agg(F.collect_set("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    find_edges = partial(_find_bucket_edges, max_distance=max_distance)
    return buckets.mapInArrow(find_edges, "source bigint, target bigint")


def _compute_simhash(text: bytes, width: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(width, len(words)))))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    bit_scores = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        set_bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        bit_scores += 2 * set_bit_counts - len(chunk)
    return int(np.packbits(bit_scores > 0).view(np.int64)[0])


def _initial_masks(max_distance: int) -> list[int]:
    """Return byte masks such that every near-duplicate pair agrees on at least one.

    By the pigeonhole principle, one half of the fingerprint holds at least half the matching bytes.
    """
    bytes_per_mask = (_FINGERPRINT_BYTES - max_distance + 1) // 2
    return [
        _to_signed_int64(sum(0xFF << 8 * position for position in positions))
        for half in (range(0, 4), range(4, 8))
        for positions in combinations(half, bytes_per_mask)
    ]


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return `mask` extended by each of `max_distance + 1` disjoint bands of its unmasked bits.

    By the pigeonhole principle, a near-duplicate pair agrees on at least one band.
    """
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    num_bands = max_distance + 1
    return [
        mask | _to_signed_int64(sum(unmasked_bits[band::num_bands]))
        for band in range(num_bands)
    ]


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _assign_lsh_buckets(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Assign each fingerprint to its LSH buckets (`mask`, `cell`), splitting oversized buckets.

    Each split masks a fraction of the remaining bits, and a bucket with b unmasked bits has at most
    2**b members. With the default parameters, this terminates within six splits for any input.
    """
    spark = fingerprints.sparkSession
    masked_fingerprint = F.col("fingerprint").bitwiseAND(F.col("mask"))
    bucket_keys = ["mask", "cell"]
    masks = set(_initial_masks(max_distance))
    members = fingerprints.withColumn("mask", F.explode(F.lit(sorted(masks))))
    finalized_dfs = []
    while True:
        members = members.withColumn("cell", masked_fingerprint)
        oversized_buckets = materialize_and_cleanup(
            members.groupBy(bucket_keys).count().filter(F.col("count") > cell_size)
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, finalized_dfs, members)
        finalized_dfs.append(
            skew_aware_join(members, oversized_buckets, bucket_keys, "anti")
        )
        refinements = [
            (mask, refined_mask)
            for mask in masks
            for refined_mask in _refine_mask(mask, max_distance)
        ]
        masks = {refined_mask for _, refined_mask in refinements}
        members = materialize_and_cleanup(
            skew_aware_join(members, oversized_buckets, bucket_keys, "semi")
            .join(
                F.broadcast(
                    spark.createDataFrame(refinements, "mask bigint, finer bigint")
                ),
                "mask",
            )
            .select("fingerprint", F.col("finer").alias("mask"))
            .distinct()
        )


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for start, end in chunk_ranges(
            bucket_sizes * bucket_sizes // 2, _PAIRS_PER_CHUNK
        ):
            members = batch["members"][start:end].flatten().to_numpy()
            bucket_ids = np.repeat(np.arange(start, end), bucket_sizes[start:end])
            masks = batch["mask"].to_numpy()[bucket_ids]
            left, right = _filter_pairs_by_matching_bytes(
                members, bucket_ids, masks, _FINGERPRINT_BYTES - max_distance
            )
            hamming_distances = np.bitwise_count(
                (members[left] ^ members[right]).view(np.uint64)
            )
            is_near_duplicate = hamming_distances <= max_distance
            roots = label_components_by_min_node(
                len(members), left[is_near_duplicate], right[is_near_duplicate]
            )
            is_non_root = members[roots] != members
            yield pa.record_batch(
                {"source": members[is_non_root], "target": members[roots][is_non_root]}
            )


def _filter_pairs_by_matching_bytes(
    members: np.ndarray, bucket_ids: np.ndarray, masks: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of same-bucket members that match in at least `min_matches` byte positions."""
    # Fully masked bytes match across the whole bucket, so count them without a posting list. At
    # least one match must still come from the posting lists for the pair to become a candidate.
    is_masked = masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0xFF
    is_implicit_match = is_masked & (is_masked.cumsum(axis=1) < min_matches)
    member_indices, byte_positions = np.nonzero(~is_implicit_match)
    byte_values = members.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[
        member_indices, byte_positions
    ]
    posting_keys = (
        bucket_ids[member_indices] * _FINGERPRINT_BYTES + byte_positions
    ) * 256 + byte_values
    order = np.argsort(posting_keys, kind="stable")
    postings = member_indices[order]
    preceding_counts = indices_within_runs(
        np.diff(find_run_bounds(posting_keys[order]))
    )

    posting_indices = np.repeat(np.arange(len(postings)), preceding_counts)
    pair_keys = (
        postings[posting_indices - 1 - indices_within_runs(preceding_counts)]
        * len(members)
        + postings[posting_indices]
    )
    unique_pair_keys, match_counts = np.unique(pair_keys, return_counts=True)
    left, right = np.divmod(unique_pair_keys, len(members))
    is_candidate = match_counts + is_implicit_match.sum(axis=1)[left] >= min_matches
    return left[is_candidate], right[is_candidate]
