import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tablemill.llm import queries
from tablemill.llm.bloom_counts import build_block, probe_levels
from tablemill.llm.language_model import score_documents, train_model
from tablemill.llm.unigrams import count_tokens, score_unigrams
from tests.llm.corpus import (
    check_and_collect_columns,
    create_input_df,
    split_lowercase_words,
    edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import assert_rows_equal, collect_sorted_rows, settings

END_TOKEN = None


def compute_unigram_scores(training_texts, texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), END_TOKEN]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        token_counts = [
            counts[token] for token in [*split_lowercase_words(text), END_TOKEN]
        ]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield len(token_counts), np.count_nonzero(token_counts), counts.total(), score


def compute_ngram_scores(training_texts, texts, order):
    """Yield reference n-gram scores, using a dictionary in place of the Bloom filter."""

    def iter_ngrams(text):
        tokens = [END_TOKEN, *split_lowercase_words(text), END_TOKEN]
        for end in range(2, len(tokens) + 1):
            yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]

    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    quantized_counts = Counter(
        {key: 0.75 * 2 ** count.bit_length() - 0.5 for key, count in counts.items()}
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
    for text in texts:
        score = 0.0
        for unigram, *higher_order_ngrams in iter_ngrams(text):
            probability = min((quantized_counts[unigram] + 0.1) / smoothed_total, 1)
            for ngram in higher_order_ngrams:
                if quantized_counts[ngram[:-1]]:
                    probability = (
                        0.6 * probability
                        + 0.4 * quantized_counts[ngram] / quantized_counts[ngram[:-1]]
                    )
            score += math.log10(probability)
        yield score


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(1)
    keys, unseen_keys = rng.integers(2**64, size=(2, 100_000), dtype=np.uint64)
    counts = rng.zipf(1.8, len(keys))
    filter_words = build_block(keys, counts, bits_per_entry=10)
    block_offsets = np.array([0, len(filter_words)])
    level_errors = probe_levels(filter_words, block_offsets, keys) - [
        int(count).bit_length() for count in counts
    ]
    assert level_errors.min() == 0 and np.mean(level_errors > 0) < 0.025
    assert np.mean(probe_levels(filter_words, block_offsets, unseen_keys) > 0) < 0.025


@pytest.mark.parametrize("order", [1, 3])
def test_broadcast_and_shuffle_scores_match_reference_on_edge_case_rows(spark, order):
    training_rows = edge_case_documents()
    scoring_rows = [*edge_case_documents(), (40, "ka never seen ka")]
    model = train_model(
        create_input_df(spark, training_rows),
        order,
        bits_per_entry=400,
        block_bytes=200_000,
    )
    expected = compute_ngram_scores(
        [row[1] for row in training_rows], [row[1] for row in scoring_rows], order
    )
    expected_approx = pytest.approx(sorted(expected), rel=1e-3)
    documents_df = create_input_df(spark, scoring_rows)
    results = [
        sorted(
            check_and_collect_columns(
                score_documents(documents_df, model, broadcast_bytes=threshold), "score"
            )
        )
        for threshold in (0, 1 << 28)
    ]
    assert results[0] == results[1]
    assert [score for (score,) in results[0]] == expected_approx


def test_filter_and_scores_are_independent_of_arrow_batch_size(spark):
    rows = [(n, f"the end of {generate_text(n, 40)}") for n in range(60)]
    documents_df = create_input_df(spark, rows).repartition(12)
    baseline_model = train_model(documents_df, block_bytes=150)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        model = train_model(documents_df, block_bytes=150)
        small_batch_scores = check_and_collect_columns(
            score_documents(documents_df, model, broadcast_bytes=0), "doc_id", "score"
        )
    assert (model.totals, collect_sorted_rows(model.blocks)) == (
        baseline_model.totals,
        collect_sorted_rows(baseline_model.blocks),
    )
    assert dict(small_batch_scores) == dict(
        check_and_collect_columns(
            score_documents(documents_df, baseline_model), "doc_id", "score"
        )
    )
    word_counts = Counter(
        word for _, text in rows for word in [*split_lowercase_words(text), END_TOKEN]
    )
    assert model.totals == (2, word_counts.total(), len(word_counts))


def test_reversed_word_order_scores_lower(spark):
    sentence = generate_text(1, 30)
    model = train_model(
        create_input_df(
            spark, [(n, f"{generate_text(n, 50)} {sentence}") for n in range(20)]
        )
    )
    rows = [(1, sentence), (2, " ".join(reversed(sentence.split())))]
    scores = dict(
        check_and_collect_columns(
            score_documents(create_input_df(spark, rows), model), "doc_id", "score"
        )
    )
    assert scores[2] < 2 * scores[1] < 0


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 1 << 23])
def test_unigram_scores_match_reference_on_edge_case_rows(spark, broadcast_bytes):
    counts = count_tokens(create_input_df(spark, edge_case_documents()[:-2]))
    scored_df = score_unigrams(
        create_input_df(spark, edge_case_documents()),
        counts,
        broadcast_bytes=broadcast_bytes,
    )
    texts = [row[1] for row in edge_case_documents()]
    assert len(check_and_collect_columns(scored_df)) == len(texts)
    metrics_df = scored_df.select("n_tokens", "n_known", "train_tokens", "base_score")
    assert_rows_equal(metrics_df, compute_unigram_scores(texts[:-2], texts))


def test_handles_empty_input(spark):
    empty_df = create_input_df(spark, [])
    single_row_df = create_input_df(spark, [(1, "a b")])
    model = train_model(empty_df)
    counts = count_tokens(empty_df)
    for threshold in (0, 100):
        assert check_and_collect_columns(
            score_documents(single_row_df, model, broadcast_bytes=threshold), "score"
        ) == [(0.0,)]
    assert check_and_collect_columns(
        score_unigrams(single_row_df, counts), "n_known", "base_score"
    ) == [(0, 0.0)]
    assert score_unigrams(score_documents(empty_df, model), counts).isEmpty()


def test_job_matches_reference_scores(spark, sample_folder):
    doc_ids, texts, *_ = zip(*sorted(load_sample_documents(sample_folder)))
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in doc_ids]
    training_texts = [
        text for text, held_out in zip(texts, held_out_mask) if not held_out
    ]
    result_df = queries.language_model_scores(spark, sample_folder)
    expected = zip(
        doc_ids, held_out_mask, compute_unigram_scores(training_texts, texts)
    )
    assert_rows_equal(
        result_df.drop("score"),
        [(doc_id, held_out, *metrics) for doc_id, held_out, metrics in expected],
    )
    score_ratios = np.array([row[-1] for row in collect_sorted_rows(result_df)]) / list(
        compute_ngram_scores(training_texts, texts, 2)
    )
    assert np.mean(np.abs(score_ratios - 1)) < 0.02
