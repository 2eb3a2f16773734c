from collections import Counter
from pathlib import Path

import pytest
import regex

from tablemill import twins
from tablemill.llm import queries
from tablemill.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpus import (
    mutate_text,
    check_and_collect_columns,
    create_input_df,
    edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    assert_rows_equal,
    get_final_plan,
    read_parquet,
    settings,
    write_parquet,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text, width=5):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_containments(documents, items):
    """Yield each document ID with the items whose containment is at least 0.8, over all pairs."""
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in set(items)
        if (item_shingles := shingles(text))
    ]
    widths = {len(shingle) for _, item in shingled_items for shingle in item}
    for doc_id, text, *_ in documents:
        doc_shingles = {
            shingle for width in widths for shingle in shingles(text, width)
        }
        containments = [
            (item_id, len(item & doc_shingles) / len(item))
            for item_id, item in shingled_items
        ]
        yield doc_id, [
            (item_id, containment)
            for item_id, containment in containments
            if containment >= 0.8
        ]


def flags(documents, items):
    return [
        (
            doc_id,
            bool(leaks),
            len(leaks),
            max((containment for _, containment in leaks), default=0.0),
        )
        for doc_id, leaks in brute_force_containments(documents, items)
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_finds_all_leaks_across_document_and_item_sizes(spark, broadcast_rows):
    template = "which of the following is true of"
    items = [(n, f"{template} {generate_text(n, 2 + n * n // 3)}") for n in range(30)]
    documents = [
        (
            100 * n + edits,
            f"{generate_text(-n, 40 * n)} {mutate_text(text, n, edits)} {template} nothing",
        )
        for n, text in items
        for edits in range(7)
    ]
    expected = [
        (doc_id, *leak)
        for doc_id, leaks in brute_force_containments(documents, items)
        for leak in leaks
    ]
    assert 60 < len(expected) < len(documents)
    with settings(spark, LARGE_DATA_CONFIG):
        leaks_df = find_leaks(
            create_input_df(spark, documents),
            create_input_df(spark, items, ITEMS_SCHEMA),
            broadcast_rows=broadcast_rows,
        )
        assert_rows_equal(leaks_df.select("doc_id", "item_id", "containment"), expected)


def test_threshold_is_inclusive_and_punctuation_is_ignored(spark):
    item = "a b c d e f g h i"
    documents_df = create_input_df(
        spark, [(1, "x A, b; C d e-f g H!"), (2, "a b c d e f g"), (3, item[::-1])]
    )
    clean_df = drop_contaminated(
        documents_df, create_input_df(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == documents_df.columns
    assert sorted(check_and_collect_columns(clean_df, "doc_id")) == [(2,), (3,)]


def test_short_items_require_exact_phrase_match(spark, tmp_path):
    items = list(enumerate(["a", "b c", "d e f", "g h i j", "k l m n o p"]))
    contaminated_texts = [
        "x x A x x a",
        "B, c x x x x",
        "x x x d e f",
        "x g h i j x",
        "b c a",
        "a k l m n o p",
    ]
    near_misses = ["aa c b x c bc", "d e x f g h i", "k l m n x m n o p"]
    documents = list(enumerate(contaminated_texts + near_misses))
    expected_leak_counts = [1, 1, 1, 1, 2, 2, 0, 0, 0]
    write_parquet(
        tmp_path / "documents.parquet", "doc_id bigint, text string", documents
    )
    write_parquet(tmp_path / "benchmark.parquet", ITEMS_SCHEMA, items)

    result_df = queries.benchmark_contamination(spark, str(tmp_path))
    assert_rows_equal(
        result_df,
        [
            (doc_id, n > 0, n, float(n > 0))
            for doc_id, n in enumerate(expected_leak_counts)
        ],
    )
    sql = twins.statement(
        "benchmark_contamination", [Path(queries.__file__).with_name("sql")]
    )
    assert_matches_sql(result_df, str(tmp_path), sql)
    clean_df = drop_contaminated(
        create_input_df(spark, documents),
        create_input_df(spark, items, ITEMS_SCHEMA),
        broadcast_rows=0,
    )
    assert sorted(check_and_collect_columns(clean_df, "doc_id")) == [(6,), (7,), (8,)]


def test_edge_case_rows(spark):
    items = [
        *[(1, generate_text(1, 30))] * 2,
        (1, generate_text(4, 25)),
        (None, generate_text(5, 40)),
        (2, generate_text(9, 150_000)[-300:]),
        (3, None),
        (4, " !? "),
        (5, "one"),
        (6, "again"),
    ]
    flagged_df = flag_contaminated(
        create_input_df(spark, edge_case_documents()),
        create_input_df(spark, items, ITEMS_SCHEMA),
    )
    actual = check_and_collect_columns(
        flagged_df, "doc_id", "contaminated", "leaked_items", "containment"
    )
    assert Counter(actual) == Counter(flags(edge_case_documents(), items))
    assert {doc_id for doc_id, is_contaminated, *_ in actual if is_contaminated} == {
        1,
        2,
        3,
        0,
        None,
        7,
        -9,
        2**62,
    }


def test_empty_tables(spark):
    documents_df = create_input_df(spark, [(1, "a b c d e")])
    items_df = create_input_df(spark, [(1, "a b c d e")], ITEMS_SCHEMA)
    assert check_and_collect_columns(
        flag_contaminated(documents_df, items_df.limit(0)), "contaminated"
    ) == [(False,)]
    assert flag_contaminated(create_input_df(spark, []), items_df).isEmpty()


def test_job_matches_brute_force_without_python_udfs(spark, sample_folder, capsys):
    items = [tuple(row.values()) for row in read_parquet(sample_folder, "benchmark")]
    result_df = queries.benchmark_contamination(spark, sample_folder)
    assert_rows_equal(result_df, flags(load_sample_documents(sample_folder), items))
    sql = twins.statement(
        "benchmark_contamination", [Path(queries.__file__).with_name("sql")]
    )
    assert_matches_sql(result_df, sample_folder, sql)
    assert "Python" not in get_final_plan(result_df, capsys)
