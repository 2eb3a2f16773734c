"""Suffix array and permuted longest-common-prefix (PLCP) array construction for a single shard.

`build_suffix_array` implements SA-IS (Nong, Zhang and Chan, DCC 2009), and `build_permuted_lcp`
follows Kärkkäinen, Manzini and Puglisi (CPM 2009).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablemill.llm.batches import indices_within_runs, find_run_bounds

_EMPTY_SLOT = -1

# Below this many suffixes, a Python loop is faster than vectorized operations.
_VECTORIZE_THRESHOLD = 128


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix start positions, in lexicographic order, for small non-negative integers."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    # One induced sort orders the leftmost S-type (LMS) substrings, regardless of seed order.
    initial_order = buckets.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = initial_order[is_lms[initial_order]]
    lms_ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if lms_ranks.max(initial=_EMPTY_SLOT) + 1 < len(lms_ranks):
        sorted_lms = lms_positions[build_suffix_array(lms_ranks)]
    return buckets.induce(sorted_lms)


def build_permuted_lcp(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array `order`, in text order.

    If both suffixes are preceded by the same symbol, the value is reducible: it is one less than at
    the previous text position. Only irreducible suffixes are compared, in blocks of doubling width.
    """
    size = len(text)
    predecessors = np.empty_like(order)
    predecessors[order] = np.append(size, order)[:-1]
    padded = np.append(text, np.zeros(size + 8, text.dtype))
    is_reducible = (
        (np.roll(text, 1) == padded[predecessors - 1])
        & (predecessors > 0)
        & (predecessors < size)
    )
    is_reducible[:1] = False

    match_end = np.arange(size, dtype=order.dtype)
    active, width = np.flatnonzero(~is_reducible), 8
    while len(active):
        left = match_end[active]
        right = predecessors[active] + (left - active)
        blocks = sliding_window_view(padded, width)
        mismatches = blocks[left] != blocks[right]
        match_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), width
        )
        match_lengths = np.minimum(match_lengths, size - np.maximum(left, right))
        match_end[active] = left + match_lengths
        active = active[match_lengths == width]
        width = 2 * width
    return np.maximum.accumulate(match_end) - np.arange(size, dtype=order.dtype)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, those smaller than the next suffix.

    The last suffix is L-type because it is larger than the empty suffix.
    """
    bounds = find_run_bounds(text)
    symbols = text[bounds[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(bounds))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order. Equal substrings share a rank."""
    by_position = np.zeros(len(text), np.int32)
    by_position[lms_positions[:-1]] = np.diff(lms_positions) + 1
    lengths = by_position[sorted_lms]
    is_new_rank = np.diff(lengths, prepend=_EMPTY_SLOT) != 0
    same_length_indices = np.flatnonzero(~is_new_rank)
    pair_indices = np.repeat(same_length_indices, lengths[same_length_indices])
    offsets = indices_within_runs(lengths[same_length_indices])
    is_new_rank[
        pair_indices[
            text[sorted_lms[pair_indices] + offsets]
            != text[sorted_lms[pair_indices - 1] + offsets]
        ]
    ] = True
    by_position[sorted_lms] = np.cumsum(is_new_rank) - 1
    return by_position[lms_positions]


class _Buckets:
    """Suffix array buckets keyed by first symbol, each holding L-type then S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self.text = text
        alphabet_size = int(text.max()) + 1
        sub_bucket_sizes = np.bincount(
            2 * text.astype(np.intp) + is_s_type, minlength=2 * alphabet_size
        )
        self.ends = np.cumsum(sub_bucket_sizes)[1::2]
        self.is_smaller_slot = np.repeat(
            np.tile([False, True], alphabet_size), sub_bucket_sizes
        )
        # Prefer int16: NumPy's stable sort uses radix sort for 16-bit integers.
        previous_symbols = np.roll(text, 1).astype(
            np.int16 if alphabet_size < 2**15 else np.int32
        )
        previous_symbols[0] = _EMPTY_SLOT
        follows_s_type = np.roll(is_s_type, 1)
        self.larger_before = np.where(follows_s_type, _EMPTY_SLOT, previous_symbols)
        self.smaller_before = np.where(follows_s_type, previous_symbols, _EMPTY_SLOT)

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Induce L-type suffixes from the seeds in a forward scan, then S-type in a backward scan."""
        size, symbols = len(self.text), self.text[seeds]
        # Suffix 0 has no preceding suffix, so it is a safe placeholder for slots the scan skips.
        order = self.is_smaller_slot.astype(np.int32) + _EMPTY_SLOT
        seed_offsets = self.ends - np.cumsum(
            np.bincount(symbols, minlength=len(self.ends))
        )
        order[seed_offsets[symbols] + np.arange(len(seeds))] = seeds
        heads = np.append(0, self.ends[:-1])
        order[heads[self.text[-1]]] = size - 1
        heads[self.text[-1]] += 1
        _induce_sort(order, heads, self.larger_before)
        order[self.is_smaller_slot] = _EMPTY_SLOT
        _induce_sort(order[::-1], size - self.ends, self.smaller_before)
        return order


def _induce_sort(
    order: np.ndarray, heads: np.ndarray, previous_buckets: np.ndarray
) -> None:
    """For each suffix i in `order`, insert suffix i - 1 at the head of its bucket, if it has one.

    Slots up to the next empty one are independent, so they are processed as one vectorized batch.
    """
    order_view = memoryview(order)
    heads_view = memoryview(heads)
    buckets_view = memoryview(previous_buckets)
    cursor = batch_size = 0
    while cursor < len(order):
        lookahead = order[cursor : cursor + 2 * batch_size + 16 * _VECTORIZE_THRESHOLD]
        is_empty = lookahead == _EMPTY_SLOT
        batch_size = int(is_empty.argmax()) or len(lookahead)
        if batch_size < _VECTORIZE_THRESHOLD:
            batch_size = _VECTORIZE_THRESHOLD
            for suffix in order_view[cursor : cursor + batch_size]:
                if (bucket := buckets_view[suffix]) != _EMPTY_SLOT:
                    order_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
        else:
            target_buckets = previous_buckets.take(lookahead[:batch_size])
            source_indices = target_buckets.argsort(kind="stable")[
                np.count_nonzero(target_buckets == _EMPTY_SLOT) :
            ]
            target_buckets = target_buckets[source_indices]
            bounds = find_run_bounds(target_buckets)
            unique_buckets = target_buckets[bounds[:-1]]
            counts = bounds[1:] - bounds[:-1]
            slot_offsets = (heads[unique_buckets] - bounds[:-1]).repeat(counts)
            order[slot_offsets + np.arange(len(source_indices))] = (
                lookahead[source_indices] - 1
            )
            heads[unique_buckets] += counts
        cursor += batch_size
