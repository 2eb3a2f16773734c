"""Exact substring deduplication with suffix arrays, based on Lee et al. (ACL 2022).

A window is a substring of `min_bytes` bytes within one document. Identical windows are adjacent in
a suffix array, so the main challenge is routing them to the same small shard:

1. Each window's anchor (minimizer) is its lowest-hash substring of one third the window length.
   Identical windows have identical anchors, and consecutive windows usually share one. Only anchors
   are shuffled at first: a window whose anchor is unique in the corpus cannot be a duplicate.
2. The remaining windows are partitioned by anchor. The shard key is derived from a location where
   the anchor occurs, so the anchors of one passage map to the same shard and it stays contiguous.
3. Each shard builds a suffix array by induced sorting. Suffixes whose longest common prefix (LCP)
   is at least one window long are duplicates.
4. Hot anchors are salted across several shards. Each shard emits one record per distinct window,
   and the records are merged by 128-bit hash to find cross-shard duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.llm.batches import (
    coalesce_batches,
    pack_arrays,
    make_row_udf,
    indices_within_runs,
    find_run_bounds,
    unpack_arrays,
    utf8_bytes,
)
from tablemill.llm.frames import (
    IDENTITY_COLUMNS,
    left_join_results,
    select_with_identity,
    materialize_and_cleanup,
)
from tablemill.llm.suffix_arrays import build_permuted_lcp, build_suffix_array
from tablemill.operators.joins import skew_aware_join

# Each row covers the windows of one document whose start offsets are in [start, end).
_WINDOWS_SCHEMA = "id bigint, variant bigint, start bigint, end bigint"
_SPANS_TYPE = "array<struct<start bigint, end bigint>>"
_WINDOW_RECORD_DTYPE = np.dtype(
    [
        ("hash", "u8", 2),
        ("id", "i8"),
        ("variant", "i8"),
        ("is_alone", "?"),
        ("start", "i4"),
    ]
)

# Hash in chunks of this many bytes so the arrays fit in the CPU cache.
_HASH_CHUNK_SIZE = 1 << 15
_SEGMENT_SIZE = 32 * _HASH_CHUNK_SIZE
_HASH_BASE = 0x9E3779B97F4A7C15

# Anchors in the same 2**12-byte bucket of a document map to the same shard.
_BUCKET_BITS = 12

# Salt per 2**15-byte block so a document dominated by a hot anchor is also split across shards.
_SPREAD_BITS = 15

# Each merge task handles the window records of about this many shards.
_SHARDS_PER_MERGE = 2


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 1 << 19,
    crowd: int = 128,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    Adds `removed_spans`, the maximal ranges of removed bytes (zero-based `start`, exclusive `end`),
    and `kept_bytes`, the remaining UTF-8 bytes, which may be cut mid-character. All occurrences are
    removed, including overlapping ones within a document; matches never cross document boundaries.
    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Every row is a
    separate document regardless of its id, so duplicate rows match each other.

    `shard_bytes` is the target mean shard size, and `crowd` is the occurrence count above which an
    anchor is salted. Neither affects the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_with_identity(documents, utf8_bytes().alias("data"))
    compute_runs = partial(_compute_anchor_runs, width=min_bytes)
    anchor_runs = materialize_and_cleanup(
        texts.mapInArrow(
            compute_runs, f"{_WINDOWS_SCHEMA}, anchor bigint, occurrences bigint"
        )
    )
    candidates = materialize_and_cleanup(_find_candidate_ranges(anchor_runs, crowd))
    duplicate_windows = _find_duplicate_windows(
        _cap_duplicate_rows(texts, anchor_runs), candidates, min_bytes, shard_bytes
    )
    spans = (
        _merge_ranges(duplicate_windows.withColumn("end", F.col("end") + min_bytes - 1))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
                "removed_spans"
            )
        )
    )
    # Only send texts with spans to remove to the Python UDF.
    remaining_bytes = make_row_udf(_remove_spans, "binary")(
        F.when(F.isnotnull("removed_spans"), utf8_bytes()), "removed_spans"
    )
    return left_join_results(documents, spans).withColumns(
        {
            "removed_spans": F.coalesce("removed_spans", F.array().cast(_SPANS_TYPE)),
            "kept_bytes": F.coalesce(remaining_bytes, utf8_bytes()),
        }
    )


def _cap_duplicate_rows(texts: DataFrame, anchor_runs: DataFrame) -> DataFrame:
    """Keep at most two copies of rows with the same id and text.

    All copies land in the same shards, and two are enough to detect the duplication.
    """
    hot_keys = materialize_and_cleanup(
        anchor_runs.filter("start = 0")
        .groupBy(*IDENTITY_COLUMNS)
        .count()
        .filter("count > 2")
    )
    if hot_keys.isEmpty():
        return texts
    deduplicated = materialize_and_cleanup(
        skew_aware_join(texts, hot_keys, IDENTITY_COLUMNS, "semi").distinct()
    )
    return (
        skew_aware_join(texts, hot_keys, IDENTITY_COLUMNS, "anti")
        .unionByName(deduplicated)
        .unionByName(deduplicated)
    )


def _find_candidate_ranges(anchor_runs: DataFrame, crowd: int) -> DataFrame:
    """Return the window ranges whose anchors occur more than once, with their shard key (`home`)."""
    location_hash = F.hash(*IDENTITY_COLUMNS, F.shiftright("start", _BUCKET_BITS))
    repeated_anchors = (
        anchor_runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"), F.min(location_hash).alias("place"))
        .filter("total > 1")
    )
    # Round up to a power of two so anchors with similar counts are salted the same way.
    num_salts = F.pow(2, F.ceil(F.log2(F.ceil(F.col("total") / crowd)))).cast("bigint")
    salt = F.pmod(
        F.xxhash64(*IDENTITY_COLUMNS, F.shiftright("start", _SPREAD_BITS)), num_salts
    )
    keyed_runs = skew_aware_join(
        anchor_runs, repeated_anchors, "anchor", "inner"
    ).withColumns({"home": F.xxhash64("place", salt), "is_spread": num_salts > 1})
    return _merge_ranges(keyed_runs, ["home", "is_spread"])


def _find_duplicate_windows(
    texts: DataFrame, pieces: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    window_count = F.col("end") - F.col("start")
    total_bytes, salted_window_count = pieces.agg(
        F.sum(window_count + width - 1), F.sum(F.when(F.col("is_spread"), window_count))
    ).first()
    num_shards = (total_bytes or 0) // shard_bytes + 1
    num_merge_groups = (salted_window_count or 0) // (
        _SHARDS_PER_MERGE * shard_bytes
    ) + 1

    range_struct = F.struct(
        "start", "end", "is_spread", F.pmod("home", F.lit(num_shards)).alias("shard")
    )
    ranges_by_document = pieces.groupBy(*IDENTITY_COLUMNS).agg(
        F.collect_list(range_struct).alias("piece")
    )
    extract_udf = make_row_udf(
        partial(_extract_substrings, width=width), "array<binary>"
    )
    shard_results = materialize_and_cleanup(
        texts.join(ranges_by_document, IDENTITY_COLUMNS)
        .withColumn("data", extract_udf("data", "piece"))
        .select(*IDENTITY_COLUMNS, F.inline(F.arrays_zip("piece", "data")))
        .select(*IDENTITY_COLUMNS, "piece.*", "data")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, width, num_merge_groups),
            f"{_WINDOWS_SCHEMA}, merge bigint, reports binary",
        )
    )

    def merge_window_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        target_bytes = _SHARDS_PER_MERGE * shard_bytes * _WINDOW_RECORD_DTYPE.itemsize
        yield from _find_cross_shard_duplicates(coalesce_batches(batches, target_bytes))

    window_records = shard_results.filter("merge IS NOT NULL").select(
        "merge", "reports"
    )
    cross_shard_duplicates = window_records.groupBy("merge").applyInArrow(
        merge_window_records, _WINDOWS_SCHEMA
    )
    return (
        shard_results.filter("merge IS NULL")
        .select(*cross_shard_duplicates.columns)
        .union(cross_shard_duplicates)
    )


def _merge_ranges(ranges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge adjacent or overlapping ranges that have the same document and `keys` values."""
    window_spec = Window.partitionBy(*IDENTITY_COLUMNS, *keys).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("is_apart", F.col("start") > max_previous_end)
        .withColumn("island", F.count_if("is_apart").over(window_spec))
        .groupBy(*IDENTITY_COLUMNS, *keys, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def _extract_substrings(data: bytes, pieces: list[dict], width: int) -> list[bytes]:
    return [data[piece["start"] : piece["end"] + width - 1] for piece in pieces]


def _remove_spans(data: bytes | None, spans: list[dict] | None) -> bytes | None:
    if not spans:
        return None
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(data)]
    return b"".join(data[start:end] for start, end in zip(starts, ends))


def _compute_offsets(values: pa.Array) -> np.ndarray:
    """Return each value's start offset in the concatenated bytes, followed by the total length."""
    return np.append(0, np.cumsum(pc.binary_length(values).to_numpy()))


def _compute_anchor_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows with the same anchor, and its occurrence count per run.

    The texts in a batch are concatenated and hashed one segment at a time, then runs are clipped to
    document boundaries. An anchor on a segment boundary is counted twice, which is harmless.
    """
    selector = _AnchorSelector(width)
    for batch in batches:
        data = unpack_arrays(batch["data"], np.uint8)
        offsets = _compute_offsets(batch["data"])
        for segment_start in range(0, len(data) - width + 1, _SEGMENT_SIZE):
            segment_end = segment_start + _SEGMENT_SIZE
            change_points, hashes = selector.find(
                data[segment_start : segment_end + width - 1]
            )
            document_starts = offsets[
                slice(*np.searchsorted(offsets[:-1], [segment_start, segment_end]))
            ]
            starts = np.sort(np.append(change_points + segment_start, document_starts))
            row_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
            ends = np.minimum(
                np.append(starts[1:], segment_end), offsets[row_indices + 1] - width + 1
            )
            is_valid = starts < ends
            hashes = hashes[
                np.searchsorted(
                    change_points + segment_start, starts[is_valid], "right"
                )
                - 1
            ]
            row_indices = row_indices[is_valid]
            starts = starts[is_valid] - offsets[row_indices]
            ends = ends[is_valid] - offsets[row_indices]
            bounds = find_run_bounds(row_indices, hashes, starts >> _SPREAD_BITS)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row_indices[bounds[:-1]])
                        for name in IDENTITY_COLUMNS
                    },
                    "start": starts[bounds[:-1]],
                    "end": ends[bounds[1:] - 1],
                    "anchor": hashes[bounds[:-1]].view(np.int64),
                    "occurrences": np.diff(bounds),
                }
            )


class _AnchorSelector:
    """Select anchors by winnowing (Schleimer et al., SIGMOD 2003) with a polynomial hash mod 2**64."""

    def __init__(self, width: int):
        self.width, self.length = width, (width + 2) // 3
        size = _HASH_CHUNK_SIZE + width - 1
        self.powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self.inverses = np.cumprod(np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64))
        self.positions = np.arange(size, dtype=np.uint64)
        self.position_mask = np.uint64(2 ** size.bit_length() - 1)

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets where the anchor position changes, and each new anchor's hash."""
        change_points = []
        anchor_hashes = []
        previous_position = -1
        for offset in range(0, len(data) - self.width + 1, _HASH_CHUNK_SIZE):
            hashes = self._hashes(data[offset : offset + len(self.powers)])
            min_hashes = self._lowest(hashes)
            run_starts = find_run_bounds(min_hashes)[:-1]
            anchor_positions = (min_hashes[run_starts] & self.position_mask).astype(
                np.int64
            )
            is_new = anchor_positions + offset != previous_position
            change_points.append(run_starts[is_new] + offset)
            anchor_hashes.append(hashes[anchor_positions[is_new]])
            previous_position = anchor_positions[-1] + offset
        return np.concatenate(change_points), np.concatenate(anchor_hashes)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        rolling_sums = prefix_sums[self.length :] - prefix_sums[: -self.length]
        hashes = rolling_sums * self.inverses[: len(rolling_sums)]
        return (hashes ^ hashes >> np.uint64(32)) * np.uint64(_HASH_BASE)

    def _lowest(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash, with the low bits replaced by its position."""
        min_hashes = hashes & ~self.position_mask | self.positions[: len(hashes)]
        num_covered = 1
        num_candidates = self.width - self.length + 1
        while step := min(num_covered, num_candidates - num_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            num_covered += step
        return min_hashes


def _search_shard(pieces: pa.Table, width: int, merges: int) -> pa.Table:
    """Return the shard's duplicate windows and its window records for the cross-shard merge."""
    # Dictionary-encode so identical substrings are sorted only once and share their suffixes.
    encoded = pieces["data"].combine_chunks().dictionary_encode()
    text = unpack_arrays(encoded.dictionary, np.uint8)
    suffix_array = build_suffix_array(text)
    group_by_position = np.empty_like(suffix_array)
    group_by_position[suffix_array] = np.cumsum(
        (build_permuted_lcp(text, suffix_array) < width)[suffix_array],
        dtype=suffix_array.dtype,
    )

    # Skip suffixes that start too close to the end of their substring to form a full window.
    window_counts = pc.subtract(pieces["end"], pieces["start"]).to_numpy()
    row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    window_offsets = indices_within_runs(window_counts)
    text_positions = (
        _compute_offsets(encoded.dictionary)[encoded.indices.to_numpy()][row_indices]
        + window_offsets
    )
    starts = pieces["start"].to_numpy()[row_indices] + window_offsets
    group_ids = group_by_position[text_positions]
    ids, variants = (pieces[name].to_numpy() for name in IDENTITY_COLUMNS)
    is_unique = np.bincount(group_ids)[group_ids] == 1
    duplicate_indices = np.flatnonzero(~is_unique)
    local_duplicates = _to_range_table(
        ids[row_indices[duplicate_indices]],
        variants[row_indices[duplicate_indices]],
        starts[duplicate_indices],
    )

    salted_indices = np.flatnonzero(pieces["is_spread"].to_numpy()[row_indices])
    representatives = salted_indices[
        np.sort(np.unique(group_ids[salted_indices], return_index=True)[1])
    ]
    data = text.tobytes()
    digests = [
        xxhash.xxh3_128_digest(data[position : position + width])
        for position in text_positions[representatives].tolist()
    ]
    records = np.empty(len(representatives), _WINDOW_RECORD_DTYPE)
    records["hash"] = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    records["id"], records["variant"] = (
        ids[row_indices[representatives]],
        variants[row_indices[representatives]],
    )
    records["start"], records["is_alone"] = (
        starts[representatives],
        is_unique[representatives],
    )
    return pa.concat_tables(
        [local_duplicates, _partition_window_records(records, merges)],
        promote_options="default",
    )


def _partition_window_records(reports: np.ndarray, merges: int) -> pa.Table:
    partition_ids = (reports["hash"][:, 0] % np.uint64(merges)).astype(np.int64)
    order = np.argsort(partition_ids, kind="stable")
    bounds = find_run_bounds(partition_ids[order])
    return pa.table(
        {
            "merge": partition_ids[order[bounds[:-1]]],
            "reports": pack_arrays(reports[order], bounds),
        }
    )


def _find_cross_shard_duplicates(
    chunks: Iterator[pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that are unique within their own shard but also occur in another.

    Only one record per distinct window is retained between chunks, however many shards contain it.
    """
    records = np.empty(0, _WINDOW_RECORD_DTYPE)
    for chunk in chunks:
        records = np.append(
            records, unpack_arrays(chunk["reports"], _WINDOW_RECORD_DTYPE)
        )
        order = np.lexsort(records["hash"].T)
        bounds = find_run_bounds(*records["hash"][order].T)
        group_sizes = np.diff(bounds)
        duplicates = records[
            np.sort(
                order[
                    np.repeat(group_sizes > 1, group_sizes) & records["is_alone"][order]
                ]
            )
        ]
        ranges = _to_range_table(
            duplicates["id"],
            duplicates["variant"],
            duplicates["start"].astype(np.int64),
        )
        yield from ranges.to_batches()
        records = records[order[bounds[:-1]]]
        records["is_alone"] &= group_sizes == 1


def _to_range_table(
    ids: np.ndarray, variants: np.ndarray, starts: np.ndarray
) -> pa.Table:
    bounds = find_run_bounds(ids, variants, starts - np.arange(len(starts)))
    first, last = bounds[:-1], bounds[1:] - 1
    columns = [ids[first], variants[first], starts[first], starts[last] + 1]
    return pa.table(columns, names=[*IDENTITY_COLUMNS, "start", "end"])
