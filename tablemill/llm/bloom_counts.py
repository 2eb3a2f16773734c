"""A log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

A count c is quantized to level 1 + floor(log2 c), and its key is inserted once per level up to
that one. A lookup probes successive levels until the first miss. The result is never an
underestimate; false positives can inflate it, with a probability that decays geometrically with
the size of the error.

The filter is partitioned by key into blocks, which are built by separate tasks. All bits of an
entry are in the same 64-bit word, so each probe is a single memory access.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from tablemill.llm.batches import splitmix64

_NUM_HASHES = 5
_LEVEL_HASH_INCREMENT = 0x9E3779B97F4A7C15
_HALF_WORD_BITS = np.uint64(32)

# Probe keys in chunks small enough for the working arrays to fit in the CPU cache.
_KEYS_PER_CHUNK = 1 << 16


def get_block_ids(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Return the block id of each 64-bit key. The mapping preserves sort order."""
    return _scale_to_range(keys, np.uint64(blocks))


def build_block(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build the 64-bit words of one block from distinct keys and their positive counts."""
    levels = np.frexp(counts)[1]
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(levels.max(initial=0)):
        word_indices, masks = _locate_entry_bits(
            keys[levels > level], level, np.uint64(len(words))
        )
        np.bitwise_or.at(words, word_indices, masks)
    return words


def probe_levels(words: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's level, or 0 if absent. Block i is `words[bounds[i]:bounds[i + 1]]`."""
    block_sizes = np.diff(bounds).astype(np.uint64)
    levels = np.zeros(len(keys), np.uint8)
    for start in range(0, len(keys), _KEYS_PER_CHUNK):
        active = np.arange(start, min(start + _KEYS_PER_CHUNK, len(keys)))
        for level in count():
            block_ids = get_block_ids(keys[active], len(block_sizes))
            word_indices, masks = _locate_entry_bits(
                keys[active], level, block_sizes[block_ids]
            )
            active = active[words[bounds[block_ids] + word_indices] & masks == masks]
            if not len(active) or level == 64:
                break
            levels[active] += 1
    return levels


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the midpoint of each level's count range."""
    return np.append(0, 1.5 * np.exp2(np.arange(64)) - 0.5)[levels]


def _locate_entry_bits(
    keys: np.ndarray, level: int, block_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its block and its bit mask at the given level."""
    hashes = splitmix64(keys + np.uint64((level + 1) * _LEVEL_HASH_INCREMENT % 2**64))
    masks = np.zeros_like(hashes)
    for shift in range(0, 6 * _NUM_HASHES, 6):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return _scale_to_range(hashes, block_sizes), masks


def _scale_to_range(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return ((hashes >> _HALF_WORD_BITS) * sizes >> _HALF_WORD_BITS).astype(np.int64)
