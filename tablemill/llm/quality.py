"""Quality rules, evaluated as a short-circuit cascade.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Each rule's
cost and rejection rate are profiled on a sample, and the rules run in descending order of
rejections per second, which is optimal for independent filters (Hellerstein and Stonebraker,
SIGMOD 1993). The order affects the cost and which rule is reported, but never whether a document
is kept.
"""

from __future__ import annotations

import operator
import string
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.llm.batches import make_row_udf, utf8_bytes
from tablemill.llm.frames import with_struct_fields

_WINDOW_WORDS = 8
_SYMBOLS = b"#*$%&|<>"
_NON_LETTER_BYTES = (string.digits + string.punctuation).encode()
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


class TextMetrics:
    """Quality metrics for one text, computed lazily and cached."""

    def __init__(self, data: bytes):
        self.data = data
        self.words = data.split()
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in all words."""
        return len(self.data.translate(None, _NON_WORD_BYTES))

    @cached_property
    def n_symbols(self) -> int:
        """Number of characters typical of markup and tables."""
        return len(self.data) - len(self.data.translate(None, _SYMBOLS))

    @cached_property
    def n_letter_words(self) -> int:
        """Number of words with a character other than ASCII digits and punctuation."""
        return len(self.data.translate(None, _NON_LETTER_BYTES).split())

    @cached_property
    def n_stutters(self) -> int:
        """Number of words identical to the preceding word."""
        return sum(map(operator.eq, self.words, islice(self.words, 1, None)))

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated 8-word windows, including first occurrences."""
        hashes = np.fromiter(map(hash, self._windows()), np.int64)
        sorted_hashes = np.sort(hashes)
        duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if not len(duplicate_hashes):
            return 0
        candidates = np.flatnonzero(np.isin(hashes, duplicate_hashes))
        windows = [
            tuple(self.words[start : start + _WINDOW_WORDS])
            for start in candidates.tolist()
        ]
        counts = Counter(windows)
        starts = candidates[[counts[window] > 1 for window in windows]]
        return int(np.diff(starts, append=self.n_words).clip(max=_WINDOW_WORDS).sum())

    def _windows(self) -> Iterator[tuple[bytes, ...]]:
        return zip(
            *(islice(self.words, offset, None) for offset in range(_WINDOW_WORDS))
        )


class QualityRule(NamedTuple):
    name: str
    rejects: Callable[[TextMetrics], bool]


class RuleEstimate(NamedTuple):
    """A rule's mean CPU time and rejection rate, as measured on a sample."""

    rule: QualityRule
    seconds: float
    rejection_rate: float


TOO_SHORT = QualityRule("too_short", lambda metrics: metrics.n_words < 20)
REPETITIVE = QualityRule(
    "repetitive", lambda metrics: 100 * metrics.n_repeat_words > 30 * metrics.n_words
)

# Intended for prose with space-delimited words. Adapted from Rae et al. (2021), appendix A.
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("symbols", lambda metrics: 10 * metrics.n_symbols > metrics.n_words),
    QualityRule(
        "word_length",
        lambda metrics: not 2 * metrics.n_words
        <= metrics.word_chars
        <= 15 * metrics.n_words,
    ),
    QualityRule(
        "few_letters", lambda metrics: 10 * metrics.n_letter_words < 6 * metrics.n_words
    ),
    QualityRule(
        "duplicate_lines", lambda metrics: 2 * metrics.n_dup_lines > len(metrics.lines)
    ),
    QualityRule(
        "stutter", lambda metrics: 10 * metrics.n_stutters > 3 * metrics.n_words
    ),
)


def estimate_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = 2000,
    seed: int = 0,
) -> list[RuleEstimate]:
    """Profile each rule independently on a random sample of about `sample_rows` documents.

    Estimates are sorted by rejections per second, descending. Ties keep their input order, and all
    rules tie on an empty DataFrame.
    """
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    profile_udf = make_row_udf(
        partial(_profile_rules, rules=rules), "array<struct<seconds double, hit int>>"
    )
    means_df = (
        documents.select("text")
        .sample(fraction, seed)
        .select(F.posexplode(profile_udf(utf8_bytes())).alias("rule", "trial"))
        .groupBy("rule")
        .agg(F.avg("trial.seconds"), F.avg("trial.hit"))
    )
    stats_by_rule = {index: stats for index, *stats in means_df.collect()}
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(index, (0, 0)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        estimates,
        key=lambda estimate: -estimate.rejection_rate / max(estimate.seconds, 1e-9),
    )


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add `kept`, `rejected_by` (a rule name or null), and the `TextMetrics` named in `measures`.

    The requested metrics are reported for every document; others are computed only if a rule that
    runs needs them. Null text is treated as empty, and is therefore too short. Results depend only
    on the text, so ids may be duplicated or null.
    """
    result = _build_rule_cascade(documents, rules, measures, sample_rows)
    return with_struct_fields(documents, result, [*measures, "kept", "rejected_by"])


def drop_rejected(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2000
) -> DataFrame:
    """Return the rows that `apply_quality_rules` keeps, unchanged and including duplicates."""
    return documents.filter(
        _build_rule_cascade(documents, rules, (), sample_rows)["kept"]
    )


def _build_rule_cascade(
    documents: DataFrame,
    rules: Sequence[QualityRule],
    measures: Sequence[str],
    sample_rows: int,
) -> Column:
    ordered_rules = [
        estimate.rule for estimate in estimate_rules(documents, rules, sample_rows)
    ]
    fields = [
        "kept boolean",
        "rejected_by string",
        *(f"{name} bigint" for name in measures),
    ]
    return make_row_udf(
        partial(_evaluate_rules, rules=ordered_rules, measures=measures),
        ", ".join(fields),
    )(utf8_bytes())


def _profile_rules(
    data: bytes, rules: Sequence[QualityRule]
) -> list[tuple[float, int]]:
    results = []
    for rule in rules:
        metrics = TextMetrics(data)
        start_time = time.thread_time()
        is_rejected = rule.rejects(metrics)
        results.append((time.thread_time() - start_time, int(is_rejected)))
    return results


def _evaluate_rules(
    data: bytes, rules: Sequence[QualityRule], measures: Sequence[str]
) -> tuple:
    metrics = TextMetrics(data)
    rejected_by = next((rule.name for rule in rules if rule.rejects(metrics)), None)
    return (
        rejected_by is None,
        rejected_by,
        *(getattr(metrics, name) for name in measures),
    )
