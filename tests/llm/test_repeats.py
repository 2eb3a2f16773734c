import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablemill.llm import queries, repeats
from tablemill.llm.repeats import remove_duplicate_substrings
from tablemill.llm.suffix_arrays import build_permuted_lcp, build_suffix_array
from tests.llm.corpus import (
    mutate_text,
    check_and_collect_columns,
    create_input_df,
    edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import LARGE_DATA_CONFIG, assert_rows_equal, settings


def brute_force_removals(documents, width=200):
    """Yield each document's ID, bytes, removed spans and kept bytes by counting every sliding window."""
    encoded_documents = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in documents
    ]

    def hash_windows(data):
        return (
            hash(data[offset : offset + width])
            for offset in range(len(data) - width + 1)
        )

    hash_counts = Counter(
        window_hash
        for _, data in encoded_documents
        for window_hash in hash_windows(data)
    )
    for doc_id, data in encoded_documents:
        duplicate_mask = np.zeros(len(data), bool)
        for offset, window_hash in enumerate(hash_windows(data)):
            if hash_counts[window_hash] > 1:
                duplicate_mask[offset : offset + width] = True
        spans = tuple(
            run.span() for run in re.finditer(b"\1+", duplicate_mask.tobytes())
        )
        yield doc_id, data, spans, np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_brute_force(spark, documents, width=200, **options):
    result_df = remove_duplicate_substrings(
        create_input_df(spark, documents), width, **options
    )
    actual = [
        (doc_id, tuple((span["start"], span["end"]) for span in spans), kept_bytes)
        for doc_id, spans, kept_bytes in check_and_collect_columns(
            result_df, "doc_id", "removed_spans", "kept_bytes"
        )
    ]
    expected = [
        (doc_id, spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in brute_force_removals(documents, width)
    ]
    assert Counter(actual) == Counter(expected)


def assert_valid_suffix_and_lcp_arrays(data):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    suffixes = [data[offset:] for offset in suffix_array]
    assert suffixes == sorted(data[offset:] for offset in range(len(data)))
    expected_lcp = [len(commonprefix(pair)) for pair in zip(suffixes, [b"", *suffixes])]
    assert build_permuted_lcp(text, suffix_array)[suffix_array].tolist() == expected_lcp


@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=80), st.integers(1, 4))
def test_builds_suffix_arrays_for_short_inputs(symbols, repetitions):
    assert_valid_suffix_and_lcp_arrays(bytes(symbols) * repetitions)


@pytest.mark.parametrize(
    "data",
    [
        bytes(random.Random(1).choices(range(2), k=12_000)),
        generate_text(1, 1800).encode(),
        b"a" * 1500,
        b"ab" * 700 + b"b" * 300,
    ],
    ids=["bits", "prose", "run", "period"],
)
def test_builds_suffix_arrays_for_long_inputs(data):
    assert_valid_suffix_and_lcp_arrays(data)


def test_duplicate_must_span_full_window_within_one_document(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=1000))
    exact = letters[:200]
    short = letters[200:399]
    split = letters[400:700]
    texts = [f"<{exact}>", f"[{exact}]", f"<{short}>", f"[{short}]"]
    texts += [split, split[:150], split[150:]]
    result_df = remove_duplicate_substrings(
        create_input_df(spark, enumerate([*texts, "z" * 200, "y" * 201]))
    )
    deduplicated_texts = [
        data.decode()
        for _, data in sorted(
            check_and_collect_columns(result_df, "doc_id", "kept_bytes")
        )
    ]
    assert deduplicated_texts == ["<>", "[]", *texts[2:], "z" * 200, ""]


@pytest.mark.parametrize(("width", "crowd"), [(200, 128), (200, 2), (17, 3), (1, 50)])
def test_removes_frequent_passages_across_small_shards(spark, width, crowd):
    passage = generate_text(0, 22)
    documents = [
        *(
            (
                n,
                f"{generate_text(n % 23, 30)} {passage} {generate_text(n % 17 + 50, 30)}",
            )
            for n in range(90)
        ),
        *(
            (n, f"{generate_text(n, 40)} {passage} {generate_text(n // 2, 12)} {n}")
            for n in range(100, 160)
        ),
        *(
            (n, mutate_text(generate_text(99, 150), n, changes=3))
            for n in range(200, 230)
        ),
    ]
    with settings(spark, LARGE_DATA_CONFIG):
        assert_matches_brute_force(
            spark, documents, width, shard_bytes=3000, crowd=crowd
        )


def test_merges_matches_across_single_row_arrow_batches(spark):
    passage = generate_text(0, 40)
    documents = [
        (n, f"{generate_text(n // 2, 15)} {passage} {generate_text(n + 500, 15)}")
        for n in range(120)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_matches_brute_force(spark, documents, shard_bytes=400, crowd=1)


def test_duplicate_rows_do_not_skew_shards(spark, monkeypatch):
    original_search = repeats._search_shard

    def search_with_size_limit(segments, *args):
        if len(segments) > 100:
            raise MemoryError(f"a shard of {len(segments)} pieces")
        return original_search(segments, *args)

    monkeypatch.setattr(repeats, "_search_shard", search_with_size_limit)
    text = generate_text(1, 80)
    documents = [
        *[(None, text)] * 2000,
        (1, f"{generate_text(2, 40)} {text[:300]}"),
        (2, generate_text(3, 80)),
    ]
    with settings(spark, LARGE_DATA_CONFIG):
        assert_matches_brute_force(spark, documents)


def test_handles_edge_case_rows(spark):
    tail_excerpt_row = (30, generate_text(9, 150_000)[-70_000:-100])
    assert_matches_brute_force(
        spark, [*edge_case_documents(), tail_excerpt_row, (31, "é" * 70_000)]
    )


def test_removes_multi_megabyte_character_run_between_unique_text(spark):
    prefix = generate_text(1, 200_000)
    suffix = generate_text(2, 50)
    result_df = remove_duplicate_substrings(
        create_input_df(spark, [(1, f"{prefix}{'-' * 3_000_000}{suffix}")])
    )
    assert check_and_collect_columns(result_df, "kept_bytes") == [
        ((prefix + suffix).encode(),)
    ]


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(create_input_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, sample_folder):
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, data, spans, kept_bytes in brute_force_removals(
            load_sample_documents(sample_folder)
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_folder), expected)
