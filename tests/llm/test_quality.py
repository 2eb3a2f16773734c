import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tablemill.llm import queries
from tablemill.llm.quality import (
    RULES,
    QualityRule,
    TextMetrics,
    drop_rejected,
    estimate_rules,
    apply_quality_rules,
)
from tests.llm.corpus import (
    check_and_collect_columns,
    create_input_df,
    edge_case_documents,
    generate_text,
    load_sample_documents,
    split_words,
)
from tests.support import read_parquet, collect_sorted_rows

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len({start + offset for start in repeat_starts for offset in range(8)}),
    )


@given(st.lists(st.sampled_from(["a a a a ", "b\n", "é ", "\r\n", "#", "\x0b", "😀 "])))
def test_metrics_match_reference(fragments):
    metrics = TextMetrics("".join(fragments).encode())
    assert tuple(
        getattr(metrics, name) for name in METRIC_COLUMNS
    ) == compute_expected_metrics("".join(fragments))


def test_each_rule_rejects_only_its_target_defect():
    words = generate_text(1, 60).split()
    # Synthetic low-quality texts, each designed to fail exactly one rule.
    failing_text_by_rule = {
        "too_short": " ".join(words[:19]),
        "repetitive": " ".join(words * 2),
        "symbols": "### ".join(words),
        "word_length": " ".join(word * 9 for word in words),
        "few_letters": " ".join(f"{word} {n}.5 -{n}" for n, word in enumerate(words)),
        "duplicate_lines": "\nmore\nhome\n".join(words),
        "stutter": " ".join(f"{word} {word}" for word in words),
    }
    for name, text in failing_text_by_rule.items():
        assert [
            rule.name for rule in RULES if rule.rejects(TextMetrics(text.encode()))
        ] == [name]
    assert not any(
        rule.rejects(TextMetrics(" ".join(words).encode())) for rule in RULES
    )


def test_ranks_rules_by_rejections_per_cost(spark):
    rules = [
        QualityRule("never", lambda metrics: False),
        QualityRule(
            "slow", lambda metrics: sum(range(100_000)) > 0 and metrics.n_words % 4 > 0
        ),
        QualityRule("cheap", lambda metrics: metrics.n_words % 2 > 0),
    ]
    documents_df = create_input_df(spark, [(n, "word " * n) for n in range(40)])
    ranked_rules = [
        (estimate.rule.name, estimate.rejection_rate)
        for estimate in estimate_rules(documents_df, rules)
    ]
    assert ranked_rules == [("cheap", 0.5), ("slow", 0.75), ("never", 0.0)]
    rejection_counts = Counter(
        check_and_collect_columns(
            apply_quality_rules(documents_df, rules), "rejected_by"
        )
    )
    assert rejection_counts == {("cheap",): 20, ("slow",): 10, (None,): 10}


def test_rules_short_circuit_on_first_rejection(spark):
    rules = [
        QualityRule("empty", lambda metrics: not metrics.words),
        QualityRule("starts with a number", lambda metrics: metrics.words[0].isdigit()),
    ]
    filtered_df = drop_rejected(
        create_input_df(spark, [(1, ""), (2, "7"), (3, "a")]), rules, sample_rows=0
    )
    assert check_and_collect_columns(filtered_df, "doc_id") == [(3,)]


def test_handles_edge_case_rows(spark):
    documents_df = create_input_df(spark, edge_case_documents())
    actual = check_and_collect_columns(
        apply_quality_rules(documents_df, measures=METRIC_COLUMNS),
        "doc_id",
        *METRIC_COLUMNS,
        "kept",
    )
    expected = [
        (doc_id, *compute_expected_metrics(text), len(set(split_words(text))) > 20)
        for doc_id, text, *_ in edge_case_documents()
    ]
    assert Counter(actual) == Counter(expected)
    assert drop_rejected(documents_df).columns == documents_df.columns


def test_handles_empty_input(spark):
    assert apply_quality_rules(create_input_df(spark, [])).isEmpty()


def test_job_matches_reference_metrics_and_quality_labels(spark, sample_folder):
    actual = collect_sorted_rows(queries.quality_verdicts(spark, sample_folder))
    expected = [
        (doc_id, *compute_expected_metrics(text))
        for doc_id, text, *_ in load_sample_documents(sample_folder)
    ]
    assert [row[:6] for row in actual] == sorted(expected)
    assert not any(failed and kept for *_, failed, kept in actual)
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet(sample_folder, "labels")
    }
    matches_label = [
        kept == labels[doc_id]
        for doc_id, *_, failed, kept in actual
        if doc_id in labels and not failed
    ]
    assert sum(matches_label) > 0.98 * len(matches_label)
