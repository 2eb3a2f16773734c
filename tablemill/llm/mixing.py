"""Mixing sources to target weights by Efraimidis-Spirakis sampling (2006).

Each source gets a budget of words. It is spent on complete epochs of the source first. For the
rest, every document draws an exponential key divided by its quality weight; in key order, the
documents are taken while the running sum of their sizes fits. That is a weighted sample without
replacement.

The running sums are made in sorted ranges, so a source of any size is shared by many tasks. They
yield one cut-off key per source, and texts are never sorted. Only built-in functions run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.llm.frames import (
    left_join_results,
    materialize_and_cleanup,
    unused_column_name,
    hash_to_uniform,
)
from tablemill.operators.ordering import with_offsets, with_row_numbers

_MIN_QUALITY = 1e-9


def word_count(column: str = "text") -> Column:
    """The number of words between ASCII white space, 0 for null."""
    words = F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("bigint")


def prose_quality(column: str = "text") -> Column:
    """A weight that is 1 for plain prose, and halves when 5% of the bytes are markup symbols."""
    share = F.try_divide(
        F.regexp_count(column, F.lit("[#*$%&|<>]")), F.octet_length(column)
    )
    return 1 / (1 + 20 * share)


def assign_round_robin_weights(
    documents: DataFrame, cycle: Sequence[float]
) -> DataFrame:
    """Give each `source`, in code point order with null last, the next `weight` of the cycle."""
    sources = with_row_numbers(
        documents.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    turn = ((F.col("position") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", F.get(F.lit(list(map(float, cycle))), turn).alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, the source's `target`, and the `copies` that the mix takes.

    The sources share `budget_share` of all sizes by `weights` (`source`, `weight`). A target
    stops at `max_epochs` times its source's size, and the excess goes to the others. Documents are
    taken whole, so a source misses its target by half a document at most. `size` and `quality`
    default to the `word_count` and `prose_quality` of the text. The same seed gives the same mix.

    Null is a source like any other, and one without a positive weight gets nothing. A null size
    is 0. A quality that is null, NaN or not positive ranks last. Rows that agree in `doc_id` (null
    too), source, size and quality are drawn together, as one document of their total size.
    """
    measured, plan = _with_mix_plan(
        documents, weights, size, quality, budget_share, max_epochs, seed
    )
    findings = {
        name: F.col(plan)[name] for name in ("size", "source_size", "target", "copies")
    }
    return measured.withColumns(findings).drop(plan)


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The rows, unchanged, each as often as `plan_mix` takes it."""
    measured, plan = _with_mix_plan(
        documents, weights, size, quality, budget_share, max_epochs, seed
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col(plan)["copies"]))
    return measured.withColumn(plan, repeats).drop(plan)


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add `target` to a stored table of `source_size` and `weight`.

    Each pass reshares what the full sources leave over, until no further one is full.
    """
    limit = F.col("source_size") * max_epochs
    weight = F.col("weight")
    per_weight = 0.0
    while True:
        is_full = weight * per_weight >= limit
        left = F.sum("source_size") * budget_share - F.sum(
            F.when(is_full, limit).otherwise(0)
        )
        raised = sources.agg(
            F.try_divide(left, F.sum(F.when(~is_full, weight)))
        ).first()[0]
        if raised is None or raised <= per_weight:
            return sources.withColumn("target", F.least(weight * per_weight, limit))
        per_weight = raised


def _with_mix_plan(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None,
    quality: Column | None,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> tuple[DataFrame, str]:
    """The documents with the findings of `plan_mix` in one struct, and that column's name."""
    size = F.greatest(word_count() if size is None else size, F.lit(0)).cast("bigint")
    quality = (prose_quality() if quality is None else quality).cast("double")
    quality = F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(_MIN_QUALITY))
    own = unused_column_name(documents)
    measured = documents.withColumn(
        own, F.struct(size.alias("size"), quality.alias("quality"))
    )
    size = F.col(own)["size"]
    key = -F.log(hash_to_uniform(F.lit(seed), "doc_id", own)) / F.col(own)["quality"]

    draws = materialize_and_cleanup(
        measured.groupBy("source", key.alias("key")).agg(F.sum(size).alias("size"))
    )
    targets = compute_source_targets(
        _compute_source_sizes_and_weights(draws, weights), budget_share, max_epochs
    )
    shared = unused_column_name(measured)
    budgets = materialize_and_cleanup(_with_cutoffs(targets, draws)).select(
        "source", F.struct("*").alias(shared)
    )
    budget = F.col(shared)
    copies = budget["epochs"] + F.when(key <= budget["cutoff"], 1).otherwise(0)
    plan = budget.withField("size", size).withField("copies", copies)
    return _join_by_source(measured, budgets).withColumn(own, plan).drop(shared), own


def _join_by_source(rows: DataFrame, findings: DataFrame) -> DataFrame:
    return left_join_results(rows, findings, {"source": F.col("source")})


def _compute_source_sizes_and_weights(
    draws: DataFrame, weights: DataFrame
) -> DataFrame:
    sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = _join_by_source(
        sizes, weights.groupBy("source").agg(F.max("weight").alias("weight"))
    )
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    return materialize_and_cleanup(weighted.withColumn("weight", weight))


def _with_cutoffs(targets: DataFrame, draws: DataFrame) -> DataFrame:
    """Add each source's complete `epochs`, and the last key that its remaining budget takes."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    budgets = with_offsets(
        targets.withColumn("epochs", epochs), ["source"], "source_size", "start"
    )
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    middle = F.col("offset") - F.col("start") + F.col("size") / 2
    cutoffs = (
        _join_by_source(
            with_offsets(draws, ["source", "key"], "size", "offset"), budgets
        )
        .filter(middle < remainder)
        .groupBy("source")
        .agg(F.max("key").alias("cutoff"))
    )
    return _join_by_source(budgets, cutoffs)
