import zlib
from collections import Counter

import pytest

from tablemill.llm import queries
from tablemill.llm.language_id import fit_centroids, identify_languages
from tests.llm.corpus import (
    check_and_collect_columns,
    create_input_df,
    edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import collect_sorted_rows

# Synthetic languages, the second of which has two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", "ka lo mi ne ru".split()),
    ("bb", "sch tz en ung ver".split()),
    ("bb", "да не ко ли ру".split()),
]


def generate_labeled_documents(start_id, stop_id):
    return [
        (
            n,
            generate_text(n, 60, LANGUAGE_SYLLABLES[n % 3][1]),
            LANGUAGE_SYLLABLES[n % 3][0],
        )
        for n in range(start_id, stop_id)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_centroids(
        create_input_df(spark, generate_labeled_documents(0, 150)), rows_per_language=40
    )


def test_identifies_language_in_each_script(spark, model):
    result_df = identify_languages(
        create_input_df(spark, generate_labeled_documents(200, 230)), model
    )
    actual = check_and_collect_columns(result_df, "lang", "language", "score")
    assert all(
        label == language and 0.8 < score <= 1 for label, language, score in actual
    )


def test_unknown_language_is_undetermined_but_reports_nearest_match(spark, model):
    greek_df = create_input_df(
        spark, [(1, generate_text(1, 60, "κα λο μι νε".split()))]
    )
    [(nearest, language)] = check_and_collect_columns(
        identify_languages(greek_df, model), "nearest", "language"
    )
    assert nearest in ("aa", "bb") and language == "und"


def test_sampling_ignores_row_order_and_duplicates(spark, model):
    refitted_model = fit_centroids(
        create_input_df(spark, generate_labeled_documents(0, 150)[::-1] * 2),
        rows_per_language=40,
    )
    assert (refitted_model.centroids == model.centroids).all()


def test_handles_edge_case_rows(spark):
    documents_df = create_input_df(
        spark, [*edge_case_documents(), (20, "12 + 34 ́", "digits")]
    )
    result_df = identify_languages(documents_df, fit_centroids(documents_df))
    actual = check_and_collect_columns(result_df, "nearest", "score")
    assert Counter(nearest for nearest, _ in actual) == {"aa": 12, "und": 5}
    assert all(
        0 < score <= 1 if nearest == "aa" else score == 0 for nearest, score in actual
    )


def test_handles_empty_input(spark, model):
    untrained_model = fit_centroids(create_input_df(spark, []))
    result_df = identify_languages(
        create_input_df(spark, [(1, "kalo")]), untrained_model
    )
    assert check_and_collect_columns(result_df, "nearest", "score", "language") == [
        ("und", 0.0, "und")
    ]
    assert identify_languages(create_input_df(spark, []), model).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too many languages"):
        fit_centroids(
            create_input_df(spark, generate_labeled_documents(0, 3)), feature_bits=26
        )


def test_job_predicts_held_out_documents(spark, sample_folder):
    labels = {
        doc_id: lang for doc_id, _, lang, _ in load_sample_documents(sample_folder)
    }
    actual = collect_sorted_rows(queries.language_predictions(spark, sample_folder))
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in sorted(labels)
    ]
    assert [row[:2] for row in actual] == expected_split
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, predicted, *_ in actual
        if held_out
    ]
    assert sum(is_correct) > 0.95 * len(is_correct)
