"""Language model tokenization: ASCII-lowercased words, followed by one end-of-text token per text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablemill.llm.batches import chunk_ranges


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens of consecutive texts, stored as `indices` into `vocabulary`."""

    lengths: np.ndarray
    indices: np.ndarray
    vocabulary: pa.Array

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct token."""
        distinct_tokens = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_tokens),
            np.uint64,
            len(distinct_tokens),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return self.vocabulary_hashes()[self.indices]


def tokenize(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[TokenBatch]:
    """Tokenize texts in chunks of about `max_bytes`.

    The end-of-text token is the empty string. Null text is treated as empty.
    """
    for start, end in chunk_ranges(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    ):
        lowercased = pc.ascii_lower(texts[start:end].cast(pa.string()).fill_null(""))
        # Any amount of trailing whitespace produces exactly one empty token when split.
        terminated = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(lowercased, "", " ")
        )
        token_lists = pc.ascii_split_whitespace(terminated)
        encoded = token_lists.flatten().cast(pa.binary()).dictionary_encode()
        lengths = token_lists.value_lengths().to_numpy().astype(np.int64)
        yield TokenBatch(lengths, encoded.indices.to_numpy(), encoded.dictionary)
    pa.default_memory_pool().release_unused()


def sum_by_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the per-token `values` for each text."""
    return np.add.reduceat(values, np.cumsum(lengths) - lengths)
