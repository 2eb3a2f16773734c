import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tablemill.llm import queries
from tablemill.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    mutate_text,
    check_and_collect_columns,
    create_input_df,
    split_lowercase_words,
    edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def reference_simhash(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, 42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return int(np.uint64(value).view(np.int64))


def groups(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def cluster_by_hamming_distance(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return groups(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def expected_components(documents):
    doc_fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text, *_ in documents
    ]
    components = cluster_by_hamming_distance(
        [fingerprint for _, fingerprint in doc_fingerprints]
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(3, 512), (3, 64), (1, 64), (7, 2000)]
)
def test_edges_form_same_components_as_all_pairs_comparison(spark, distance, cell_size):
    rng = random.Random(distance)
    fingerprints = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 9)))
        )
        for centre in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(500)
    }
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        find_near_duplicate_edges(fingerprints_df, distance, cell_size)
    )
    assert groups(fingerprints, edges) == cluster_by_hamming_distance(
        fingerprints, distance
    )


def test_groups_edge_case_rows_and_near_duplicates(spark):
    documents = [
        *edge_case_documents(),
        *((20 + n, mutate_text(generate_text(0, 400), n)) for n in range(40)),
    ]
    expected = [
        (doc_id, to_signed_int64(fingerprint), component_id)
        for doc_id, fingerprint, component_id in expected_components(documents)
    ]
    assert (
        len(
            {
                component_id
                for doc_id, _, component_id in expected
                if doc_id in range(20, 60)
            }
        )
        < 20
    )
    result_df = find_near_duplicate_groups(create_input_df(spark, documents))
    assert_rows_equal(
        result_df.select("doc_id", "fingerprint", "component_id"), expected
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    documents_df = create_input_df(spark, edge_case_documents())
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    doc_ids = [
        doc_id for (doc_id,) in check_and_collect_columns(deduplicated_df, "doc_id")
    ]
    assert sorted(doc_ids, key=str) == [-9, 0, 1, 3, 3, 4, 2**62, 7, 8, None]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_input_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, sample_folder):
    expected = expected_components(load_sample_documents(sample_folder))
    assert_rows_equal(
        queries.simhash_groups(spark, sample_folder),
        [
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in expected
        ],
    )
