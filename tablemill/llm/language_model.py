"""An n-gram language model backed by a log-frequency Bloom filter.

Every n-gram in the corpus is counted, with no pruning. The filter uses about two bytes per n-gram
and stores no text, so it can be broadcast and documents scored without a shuffle. A filter above
the broadcast limit stays in a DataFrame, and the probes are shuffled to its blocks instead. Both
strategies produce the same scores.

Probabilities use Jelinek-Mercer interpolation (Talbot and Osborne, EMNLP 2007).
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.batches import (
    coalesce_batches,
    pack_arrays,
    indices_within_runs,
    find_run_bounds,
    splitmix64,
    unpack_arrays,
)
from tablemill.llm.bloom_counts import (
    get_block_ids,
    build_block,
    estimate_counts,
    probe_levels,
)
from tablemill.llm.frames import (
    IDENTITY_COLUMNS,
    left_join_results,
    select_with_identity,
    materialize_and_cleanup,
)
from tablemill.llm.tokens import sum_by_text, tokenize

_DOCUMENT_DTYPE = np.dtype([("id", "i8"), ("variant", "i8"), ("length", "i8")])

# Scoring needs about 40x the text size in temporary arrays, on top of the broadcast filter.
_SCORING_CHUNK_SIZE = 1 << 19

# Marks the start of the filter in the pickled broadcast. Its length also keeps the words aligned.
_BROADCAST_MAGIC = b"bloom filter:"


class Smoothing(NamedTuple):
    """The unigram pseudocount (`added`) and the interpolation `weight` of each higher order."""

    added: float = 0.1
    weight: float = 0.4


class ModelStats(NamedTuple):
    """A model's n-gram order, exact token count and exact vocabulary size."""

    order: int
    tokens: int
    distinct: int


class BloomModel(NamedTuple):
    """A trained model. `blocks` materializes the `size` and `words` of each non-empty `block`."""

    blocks: DataFrame
    block_count: int
    size_in_bytes: int
    totals: ModelStats


def train_model(
    documents: DataFrame,
    order: int = 2,
    bits_per_entry: int = 10,
    block_bytes: int = 1 << 23,
) -> BloomModel:
    """Train a model by counting the n-grams of up to `order` tokens in all rows.

    Null and empty texts contribute an end token, duplicate rows are counted each time, and empty
    input yields an empty model. Ten bits per entry give a false positive rate of about 2%. Each
    block is built by one task from the n-grams of about `block_bytes / order` bytes of text. Counts
    are aggregated incrementally, so memory scales with the number of distinct n-grams, regardless
    of their frequency.
    """
    texts_df = documents.select("text")
    num_blocks = (
        texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) * order // block_bytes + 1

    def build_block_from_counts(
        count_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _build_filter_block(
            coalesce_batches(count_batches, 2 * block_bytes), bits_per_entry
        )

    blocks_df = materialize_and_cleanup(
        texts_df.mapInArrow(
            partial(_count_ngrams, order=order, blocks=num_blocks),
            "block bigint, keys binary, counts binary, is_unigram boolean",
        )
        .groupBy("block")
        .applyInArrow(
            build_block_from_counts,
            "block bigint, size bigint, tokens bigint, distinct bigint, words binary",
        )
    )
    sums = (F.zeroifnull(F.sum(name)) for name in ("size", "tokens", "distinct"))
    num_words, num_tokens, vocab_size = blocks_df.agg(*sums).first()
    return BloomModel(
        blocks_df, num_blocks, 8 * num_words, ModelStats(order, num_tokens, vocab_size)
    )


def score_documents(
    documents: DataFrame,
    model: BloomModel,
    smoothing: Smoothing = Smoothing(),
    broadcast_bytes: int = 1 << 28,
) -> DataFrame:
    """Add `score`, the log10 probability of the whole text including its end token.

    Null text is treated as empty. Scores depend only on the text, so ids may be duplicated or null.
    The filter is broadcast if it fits in `broadcast_bytes`, and each executor holds one copy.
    """
    if model.size_in_bytes > broadcast_bytes:
        return left_join_results(
            documents, _score_by_shuffle(documents, model, smoothing)
        )
    (broadcast, bounds), stats = _broadcast_filter(model), model.totals

    @F.arrow_udf("double")
    def bloom_score(texts: pa.Array) -> pa.Array:
        words = _mmap_broadcast_words(broadcast, bounds[-1])
        scores = []
        for tokens in tokenize(texts, _SCORING_CHUNK_SIZE):
            scorer = _NgramScorer(tokens.hashes(), tokens.lengths, stats.order)
            levels = probe_levels(words, bounds, scorer.keys)
            scores.append(scorer.scores(levels, stats, smoothing))
        return pa.array(np.concatenate(scores))

    return documents.withColumn("score", bloom_score("text"))


def _compute_ngram_keys(
    hashes: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n in 1..`order`, yield the keys of the n-grams ending at each token and a validity mask.

    An n-gram is valid if it lies within its text. Every text is preceded by an end token, which
    doubles as its start token.
    """
    keys = hashes
    positions = indices_within_runs(lengths)
    for n in range(1, order + 1):
        yield keys, positions >= n - 2
        keys = splitmix64(np.roll(keys, 1)) ^ hashes


class _NgramScorer:
    """Collects the distinct n-gram `keys` of a chunk of texts and scores it from probe results."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray, order: int):
        keys, self.is_inside = zip(*_compute_ngram_keys(hashes, lengths, order))
        self.keys, self.index = np.unique(np.concatenate(keys), return_inverse=True)
        self.lengths = lengths

    def scores(
        self, levels: np.ndarray, stats: ModelStats, smoothing: Smoothing
    ) -> np.ndarray:
        pseudocount, weight = smoothing
        ngram_levels, *higher_order_levels = levels[self.index].reshape(stats.order, -1)
        smoothed_total = stats.tokens + pseudocount * (stats.distinct + 1)
        probs = np.minimum(
            (estimate_counts(ngram_levels) + pseudocount) / smoothed_total, 1
        )
        for probed_levels, is_inside in zip(higher_order_levels, self.is_inside[1:]):
            context_levels = np.roll(ngram_levels, 1) * is_inside
            # An n-gram cannot be more frequent than its prefix or suffix, so capping its level
            # corrects most false positives.
            ngram_levels = np.minimum(
                probed_levels, np.minimum(context_levels, ngram_levels)
            )
            conditional_probs = estimate_counts(ngram_levels) / np.maximum(
                estimate_counts(context_levels), 1
            )
            probs += weight * (context_levels > 0) * (conditional_probs - probs)
        return sum_by_text(np.log10(probs), self.lengths)


def _partition_by_block(
    keys: np.ndarray, blocks: int, **values: np.ndarray
) -> dict[str, pa.Array]:
    """Partition the sorted keys and their aligned value arrays into one row per block."""
    block_ids = get_block_ids(keys, blocks)
    bounds = find_run_bounds(block_ids)
    packed_columns = {
        name: pack_arrays(array, bounds)
        for name, array in {"keys": keys, **values}.items()
    }
    return {"block": pa.array(block_ids[bounds[:-1]]), **packed_columns}


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, blocks: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts per chunk so that frequent n-grams do not skew the shuffle."""
    for batch in batches:
        for tokens in tokenize(batch["text"]):
            for n, (keys, is_inside) in enumerate(
                _compute_ngram_keys(tokens.hashes(), tokens.lengths, order)
            ):
                keys, counts = np.unique(keys[is_inside], return_counts=True)
                columns = _partition_by_block(
                    keys, blocks, counts=counts.astype(np.uint32)
                )
                yield pa.record_batch(
                    {**columns, "is_unigram": np.full(len(columns["block"]), n == 0)}
                )


def _build_filter_block(
    partial_counts: Iterator[pa.Table], bits_per_entry: int
) -> pa.RecordBatch:
    keys = vocabulary = np.empty(0, np.uint64)
    counts, num_tokens = np.empty(0), 0
    for table in partial_counts:
        keys = np.append(keys, unpack_arrays(table["keys"], np.uint64))
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(
            inverse, np.append(counts, unpack_arrays(table["counts"], np.uint32))
        )
        unigrams = table.filter(table["is_unigram"])
        vocabulary = np.union1d(vocabulary, unpack_arrays(unigrams["keys"], np.uint64))
        num_tokens += int(unpack_arrays(unigrams["counts"], np.uint32).sum())
    words = build_block(keys, counts, bits_per_entry)
    block_row = {
        "block": table["block"][0].as_py(),
        "size": len(words),
        "tokens": num_tokens,
        "distinct": len(vocabulary),
        "words": words.tobytes(),
    }
    return pa.RecordBatch.from_pylist([block_row])


def _broadcast_filter(model: BloomModel) -> tuple[Broadcast, np.ndarray]:
    """Broadcast all blocks as one contiguous buffer and return it with the block boundaries.

    An empty block occupies one 64-bit word.
    """
    sizes = np.ones(model.block_count, np.int64)
    for block_id, size in model.blocks.select("block", "size").collect():
        sizes[block_id] = size
    bounds = np.append(0, np.cumsum(sizes))
    payload = bytearray(len(_BROADCAST_MAGIC) + 8 * int(bounds[-1]))
    payload[: len(_BROADCAST_MAGIC)] = _BROADCAST_MAGIC
    words = memoryview(payload)[len(_BROADCAST_MAGIC) :]
    for block_id, block_words in model.blocks.select(
        "block", "words"
    ).toLocalIterator():
        words[8 * bounds[block_id] : 8 * bounds[block_id + 1]] = block_words
    return model.blocks.sparkSession.sparkContext.broadcast(payload), bounds


def _mmap_broadcast_words(broadcast: Broadcast, count: int) -> np.ndarray:
    """Memory-map the executor's broadcast file so that its Python workers share one copy.

    An encrypted broadcast has no such file, so it falls back to `Broadcast.value`.
    """
    if path := getattr(broadcast, "_path", None):
        with open(path, "rb") as file:
            payload = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    else:
        payload = broadcast.value
    return np.frombuffer(
        payload,
        np.uint64,
        count,
        payload.find(_BROADCAST_MAGIC) + len(_BROADCAST_MAGIC),
    )


def _score_by_shuffle(
    documents: DataFrame, model: BloomModel, smoothing: Smoothing
) -> DataFrame:
    """Score documents by shuffling each chunk's distinct keys to their blocks to look up levels."""
    stats = model.totals
    num_blocks = model.block_count
    chunks_df = materialize_and_cleanup(
        select_with_identity(documents, "text")
        .mapInArrow(
            _hash_token_chunks, "texts binary, vocabulary binary, indices binary"
        )
        .withColumn("portion", F.monotonically_increasing_id())
    )
    build_requests = partial(
        _build_probe_requests, order=stats.order, blocks=num_blocks
    )
    probes_df = chunks_df.mapInArrow(
        build_requests, "block bigint, keys binary, portion bigint"
    )
    levels_df = materialize_and_cleanup(
        probes_df.unionByName(
            model.blocks.select("block", "words"), allowMissingColumns=True
        )
        .repartition("block")
        .sortWithinPartitions("block", F.asc_nulls_first("portion"))
        .mapInArrow(
            _process_probe_requests, "portion bigint, block bigint, levels binary"
        )
    )
    return (
        chunks_df.groupBy("portion")
        .cogroup(levels_df.groupBy("portion"))
        .applyInArrow(
            lambda chunk, probe_results: _score_chunk(
                chunk, probe_results, stats, smoothing
            ),
            "id bigint, variant bigint, score double",
        )
        .dropDuplicates(IDENTITY_COLUMNS)
    )


def _hash_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for tokens in tokenize(batch["text"]):
            rows = batch.slice(offset, len(tokens.lengths))
            columns = [
                *(rows[name].to_numpy() for name in IDENTITY_COLUMNS),
                tokens.lengths,
            ]
            chunk = {
                "texts": np.rec.fromarrays(columns, _DOCUMENT_DTYPE),
                "vocabulary": tokens.vocabulary_hashes(),
                "indices": tokens.indices.astype(np.int32),
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in chunk.items()}
            )
            offset += len(rows)


def _build_chunk_scorer(chunk: pa.Table | pa.RecordBatch, order: int) -> _NgramScorer:
    hashes = unpack_arrays(chunk["vocabulary"], np.uint64)[
        unpack_arrays(chunk["indices"], np.int32)
    ]
    return _NgramScorer(
        hashes, unpack_arrays(chunk["texts"], _DOCUMENT_DTYPE)["length"], order
    )


def _build_probe_requests(
    batches: Iterator[pa.RecordBatch], order: int, blocks: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, chunk_id in enumerate(batch["portion"]):
            probes = _partition_by_block(
                _build_chunk_scorer(batch.slice(row_index, 1), order).keys, blocks
            )
            yield pa.record_batch(
                {**probes, "portion": pa.repeat(chunk_id, len(probes["block"]))}
            )


def _process_probe_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Look up each probe request in its filter block.

    A block's words are sorted ahead of its probes, so any number of probes can be streamed.
    """
    block_cache = {}
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        is_probe = batch["portion"].is_valid().to_numpy(zero_copy_only=False)
        for start, end in pairwise(find_run_bounds(block_ids, is_probe).tolist()):
            rows = batch[start:end]
            if is_probe[start]:
                yield _probe_block(
                    rows, block_cache.get(block_ids[start], np.zeros(1, np.uint64))
                )
            else:
                block_cache = {
                    block_ids[start]: unpack_arrays(rows["words"], np.uint64)
                }


def _probe_block(probes: pa.RecordBatch, words: np.ndarray) -> pa.RecordBatch:
    levels = probe_levels(
        words, np.array([0, len(words)]), unpack_arrays(probes["keys"], np.uint64)
    )
    bounds = np.append(0, np.cumsum(pc.binary_length(probes["keys"]).to_numpy() // 8))
    return probes.select(["portion", "block"]).append_column(
        "levels", pack_arrays(levels, bounds)
    )


def _score_chunk(
    chunk: pa.Table, probe_results: pa.Table, stats: ModelStats, smoothing: Smoothing
) -> pa.Table:
    levels = unpack_arrays(probe_results.sort_by("block")["levels"], np.uint8)
    scores = _build_chunk_scorer(chunk, stats.order).scores(levels, stats, smoothing)
    doc_metadata = unpack_arrays(chunk["texts"], _DOCUMENT_DTYPE)
    return pa.table(
        {**{name: doc_metadata[name] for name in IDENTITY_COLUMNS}, "score": scores}
    )
