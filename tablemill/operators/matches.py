"""Find each member's top matches within small groups, without materializing or shuffling pairs.

Members are partitioned by group along with their traits. Each task scores the pairs of many
groups at a time, in chunks of bounded size, and emits one top-N list per member.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MATCHES_SCHEMA = (
    "member bigint, others array<bigint>, scores array<double>, reasons array<tinyint>"
)

# Approximate number of trait weights and scores that a task holds in memory at once.
_CELLS_PER_CHUNK = 2**18


def find_top_matches_per_group(
    members_df: DataFrame, weights: Sequence[float], scale: int, count: int
) -> DataFrame:
    """Return the top `count` `others`, with `scores` and `reasons`, per `group` and `member`.

    Each member has a `bonus` and the parallel arrays `traits`, `kinds` and `ties` (integer trait
    weights). A candidate's score is its own bonus plus, for each kind, the summed `ties` of the
    shared traits, divided by `scale` and multiplied by the kind's weight. Equal scores rank the
    lower member ID first. The reason is the kind that contributes the most, or the number of
    kinds if none contributes.
    """
    sorted_df = members_df.repartition("group").sortWithinPartitions("group", "member")
    return sorted_df.mapInArrow(
        partial(_match, weights=weights, scale=scale, count=count), _MATCHES_SCHEMA
    )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Re-batch the rows so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        [combined] = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        )
        groups = combined["group"].to_numpy()
        last_group_start = int(np.searchsorted(groups, groups[-1]))
        pending = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from pending


def _run_starts_and_lengths(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the start index and length of its run of equal keys."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(np.r_[True, key_changed])
    lengths = np.diff(starts, append=len(keys[0]))
    return np.repeat(starts, lengths), np.repeat(lengths, lengths)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def _iter_shared_traits(
    batch: pa.RecordBatch, num_kinds: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of (query rows, same-group candidate rows, shared trait weights by kind)."""
    group_start, group_size = _run_starts_and_lengths(batch["group"].to_numpy())
    traits, kinds, trait_weights = (
        batch[name].flatten().to_numpy() for name in ("traits", "kinds", "ties")
    )
    trait_counts = batch["traits"].value_lengths().to_numpy().astype(np.int64)
    offsets = np.cumsum(trait_counts) - trait_counts
    row_ids = np.repeat(np.arange(len(batch)), trait_counts)

    # Build an inverted index: a stable sort makes the rows of each (trait, group) contiguous.
    order = np.argsort(traits, kind="stable")
    run_start, run_length = np.empty((2, len(order)), np.int64)
    run_start[order], run_length[order] = _run_starts_and_lengths(
        traits[order], group_start[row_ids[order]]
    )
    index_in_group = (row_ids - group_start[row_ids])[order]

    size_order = np.argsort(group_size, kind="stable")
    cumulative_cells = np.cumsum(
        (np.bincount(row_ids, run_length, len(batch)) + num_kinds * group_size)[
            size_order
        ]
    )
    split_points = (
        np.flatnonzero(
            np.diff(group_size[size_order])
            + np.diff(cumulative_cells // _CELLS_PER_CHUNK)
        )
        + 1
    )
    for query_rows in np.split(size_order, split_points):
        shape = num_kinds, len(query_rows), group_size[query_rows[0]]
        trait_idx = _concat_ranges(offsets[query_rows], trait_counts[query_rows])
        query_idx = np.repeat(np.arange(len(query_rows)), trait_counts[query_rows])
        base_idx = np.ravel_multi_index((kinds[trait_idx], query_idx, 0), shape)
        cell_idx = (
            np.repeat(base_idx, run_length[trait_idx])
            + index_in_group[
                _concat_ranges(run_start[trait_idx], run_length[trait_idx])
            ]
        )
        shared_weights = np.bincount(
            cell_idx,
            np.repeat(trait_weights[trait_idx].astype(float), run_length[trait_idx]),
            np.prod(shape),
        )
        yield query_rows, group_start[query_rows, None] + np.arange(
            shape[-1]
        ), shared_weights.reshape(shape)


def _match(
    batches: Iterator[pa.RecordBatch], weights: Sequence[float], scale: int, count: int
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_groups(batches):
        member_ids = batch["member"].to_numpy()
        bonus = batch["bonus"].to_numpy()
        results = []
        for query_rows, candidate_rows, shared_weights in _iter_shared_traits(
            batch, len(weights)
        ):
            kind_scores = shared_weights / scale * np.reshape(weights, (-1, 1, 1))
            scores = sum(kind_scores, bonus[candidate_rows])
            query_idx = np.arange(len(query_rows))[:, None]
            masked_scores = np.where(
                candidate_rows == query_rows[:, None], -np.inf, scores
            )
            top_idx = np.empty(
                (len(query_rows), min(count, candidate_rows.shape[1] - 1)), np.int64
            )
            for rank in range(top_idx.shape[1]):
                top_idx[:, rank] = masked_scores.argmax(axis=1)
                masked_scores[query_idx[:, 0], top_idx[:, rank]] = -np.inf
            top_kind_scores = kind_scores[:, query_idx, top_idx]
            reasons = np.where(
                top_kind_scores.any(axis=0),
                top_kind_scores.argmax(axis=0),
                len(weights),
            )
            columns = {
                "member": member_ids[query_rows],
                "others": _to_list_array(
                    member_ids[candidate_rows[query_idx, top_idx]]
                ),
                "scores": _to_list_array(scores[query_idx, top_idx]),
                "reasons": _to_list_array(reasons.astype(np.int8)),
            }
            results.append(pa.record_batch(columns))
        yield from pa.Table.from_batches(results).combine_chunks().to_batches()


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
