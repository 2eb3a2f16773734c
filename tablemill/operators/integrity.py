"""Check the keys and constraints that Parquet cannot enforce. The checks never remove rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.operators.reshape import union_with_labels, union_all


@dataclass(frozen=True)
class TableConstraints:
    """The integrity constraints of a table.

    `key` is the primary key, `names` are non-nullable columns, `flags` must be 0, 1 or null, and
    `parents` maps each foreign-key column to the table whose single-column key it references.
    """

    key: tuple[str, ...]
    names: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)


def find_constraint_violations(df: DataFrame, rules: TableConstraints) -> DataFrame:
    """Return `rule`, `key_text` and `row_count` for each key that violates a rule, in one pass."""
    has_null_key = _any_column_predicate(rules.key, "IS NULL")
    count_exprs = {
        "null_key": f"IF({has_null_key}, count(*), 0)",
        "repeated_key": f"IF({has_null_key} OR count(*) = 1, 0, count(*))",
    }
    if rules.names:
        count_exprs["null_name"] = (
            f"count_if({_any_column_predicate(rules.names, 'IS NULL')})"
        )
    if rules.flags:
        count_exprs["bad_flag"] = (
            f"count_if({_any_column_predicate(rules.flags, 'NOT IN (0, 1)')})"
        )
    key_values = ", ".join(f"STRING(`{column}`)" for column in rules.key)
    return (
        df.groupBy(*rules.key)
        .agg(
            *(
                F.expr(f"{count_expr} AS {rule}")
                for rule, count_expr in count_exprs.items()
            )
        )
        .filter(_any_column_predicate(count_exprs, "> 0"))
        .selectExpr(
            f"array_join(array({key_values}), '|', '') AS key_text", *count_exprs
        )
        .unpivot("key_text", None, "rule", "row_count")
        .filter("row_count > 0")
        .selectExpr("rule", "key_text", "row_count")
    )


def _any_column_predicate(columns: Iterable[str], condition: str) -> str:
    return " OR ".join(f"`{column}` {condition}" for column in columns)


def violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableConstraints]
) -> DataFrame:
    """Union `find_constraint_violations` over all tables with rules, with `table_name` first."""
    violations_by_table = {
        name: find_constraint_violations(tables[name], rules[name]) for name in rules
    }
    return union_with_labels(violations_by_table, "table_name")


def orphans(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableConstraints]
) -> DataFrame:
    """Return `table_name`, `column_name`, `missing_id` and `row_count` per orphaned foreign key.

    All foreign keys referencing a parent are aggregated together with the parent's own ids, so no
    join is needed. Partial aggregation reduces even a heavily skewed id to one count per task
    before the shuffle.
    """
    foreign_keys_by_parent = defaultdict(list)
    for table_name, constraints in rules.items():
        for column, parent in constraints.parents.items():
            foreign_keys_by_parent[parent].append((table_name, column))
    return union_all(
        _find_orphaned_foreign_keys(tables, (parent, *rules[parent].key), foreign_keys)
        for parent, foreign_keys in foreign_keys_by_parent.items()
    )


def _find_orphaned_foreign_keys(
    tables: Mapping[str, DataFrame],
    parent_key: tuple[str, str],
    foreign_keys: list[tuple[str, str]],
) -> DataFrame:
    """Return foreign-key values missing from `parent_key`. Each key is a (table, column) pair."""
    sources = [parent_key, *foreign_keys]
    ids = union_all(
        tables[table].selectExpr(
            f"{source_index} AS source", f"`{column}` AS missing_id"
        )
        for source_index, (table, column) in enumerate(sources)
    )
    count_exprs = ", ".join(
        f"count_if(source = {source_index})" for source_index in range(len(sources))
    )
    table_names, column_names = (F.lit(list(names)) for names in zip(*sources))
    return (
        ids.dropna()
        .groupBy("missing_id")
        .agg(F.expr(f"array({count_exprs}) AS counts"))
        .filter("counts[0] = 0")
        .select(
            "missing_id", F.inline(F.arrays_zip(table_names, column_names, "counts"))
        )
        .toDF("missing_id", "table_name", "column_name", "row_count")
        .filter("row_count > 0")
        .select("table_name", "column_name", "missing_id", "row_count")
    )
