"""Schemas, validation and staging for the seven dumps.

Each line of a dump has a `line_no` and string fields. A line is valid if its key fields parse as
numbers and its flag, if the dump has one, is `0`, `1` or null. Valid lines are deduplicated by key,
keeping the first. Staged lines retain their raw text, plus a numeric `<field>_key` per key field.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.concurrency import in_parallel
from tablemill.functions.numbers import prefixed_id, whole_number
from tablemill.operators.joins import skew_aware_join
from tablemill.operators.ranking import first_per_key
from tablemill.operators.reshape import union_with_labels, with_computed_columns
from tablemill.sources import scratch
from tablemill.sources.files import Location
from tablemill.sources.store import Release, TableStore
from tablemill.sources.tables import read_table, require_columns
from tablemill.sources.tsv import read_dump

REJECTS_TABLE = "rejected_lines"
REJECT_REASONS = ("bad_key", "bad_flag", "repeated_key")


@dataclass(frozen=True)
class DumpSpec:
    """A dump's fields in file order. The key is the first field (an id), plus `ordering` if any."""

    name: str
    fields: tuple[str, ...]
    flag: str | None = None

    @property
    def key_fields(self) -> list[str]:
        return [
            self.fields[0],
            *(field for field in self.fields if field == "ordering"),
        ]

    @property
    def key(self) -> list[str]:
        return [f"{field}_key" for field in self.key_fields]

    @property
    def schema(self) -> str:
        return ", ".join(
            ["line_no bigint", *(f"{field} string" for field in self.fields)]
        )

    @property
    def file_stem(self) -> str:
        return self.name.replace("_", ".")

    @property
    def staging_table(self) -> str:
        return f"STAGING_{self.name.upper()}"


TITLE_BASICS = DumpSpec(
    "title_basics",
    (
        "title_id",
        "title_type",
        "primary_title",
        "original_title",
        "is_adult",
        "start_year",
        "end_year",
        "run_time_minutes",
        "genres",
    ),
    flag="is_adult",
)
NAME_BASICS = DumpSpec(
    "name_basics",
    (
        "person_id",
        "primary_name",
        "birth_year",
        "death_year",
        "primary_profession",
        "known_for_titles",
    ),
)
TITLE_PRINCIPALS = DumpSpec(
    "title_principals",
    ("title_id", "ordering", "person_id", "category", "job", "characters"),
)
TITLE_CREW = DumpSpec("title_crew", ("title_id", "directors", "writers"))
TITLE_EPISODE = DumpSpec(
    "title_episode",
    ("episode_id", "parent_title_id", "season_number", "episode_number"),
)
TITLE_RATINGS = DumpSpec(
    "title_ratings", ("title_id", "average_rating", "number_of_votes")
)
TITLE_AKAS = DumpSpec(
    "title_akas",
    (
        "title_id",
        "ordering",
        "title",
        "region",
        "language",
        "types",
        "attributes",
        "is_original_title",
    ),
    flag="is_original_title",
)

# Ordered largest first, so that the largest dumps start processing first.
DUMPS = (
    TITLE_PRINCIPALS,
    TITLE_AKAS,
    NAME_BASICS,
    TITLE_BASICS,
    TITLE_CREW,
    TITLE_EPISODE,
    TITLE_RATINGS,
)


def read_lines(
    spark: SparkSession, folder: str, dump: DumpSpec, table: str | None = None
) -> DataFrame:
    """Read a dump's lines from an input table, by default the one named after the dump."""
    return read_table(spark, folder, table or dump.name, dump.schema)


def read_all_lines(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the lines of all dumps from their input tables, keyed by dump name.

    Tables are read with their stored schema, so that missing columns can be detected.
    """
    return in_parallel(
        spark,
        {dump.name: partial(read_table, spark, folder, dump.name) for dump in DUMPS},
    )


def read_all_files(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Find the dumps in a folder by their standard file names and read them with `read_files`.

    For example, title_akas matches `title.akas*.tsv.gz`, `title.akas*.tsv` or the folder `title.akas`.
    """
    pattern = "{{{0},{0}*.tsv,{0}*.tsv.gz}}"
    folder = Location(spark, source)
    return read_files(
        spark, {dump: folder.glob(pattern.format(dump.file_stem)) for dump in DUMPS}
    )


def read_files(
    spark: SparkSession, paths: Mapping[DumpSpec, list[str]]
) -> dict[str, DataFrame]:
    """Read each dump from its files or folders and apply `check_lines`, keyed by dump name.

    Raises `FileNotFoundError`, before anything is read, if a dump is missing or empty.
    """
    read_tasks = {}
    for dump, dump_paths in paths.items():
        if not any(
            file.exists() and file.size()
            for file in map(partial(Location, spark), dump_paths)
        ):
            raise FileNotFoundError(f"no {dump.file_stem} dump has landed")
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in dump_paths]
        validate = partial(check_lines, dump=dump)
        read_tasks[dump.name] = partial(
            read_dump, spark, escaped_paths, dump.fields, derive=validate
        )
    return in_parallel(spark, read_tasks)


def check_lines(lines: DataFrame, dump: DumpSpec) -> DataFrame:
    """Add the numeric key columns and `reason`: `bad_key`, `bad_flag`, or null for a valid line."""
    key_parsers = zip(dump.key, dump.key_fields, (prefixed_id, whole_number))
    reason = F.when(
        F.col(dump.key[0]).isNull() | F.col(dump.key[-1]).isNull(), "bad_key"
    )
    if dump.flag:
        reason = reason.when(~F.col(dump.flag).isin("0", "1"), "bad_flag")
    keyed = with_computed_columns(
        lines, **{key: parse(F.col(field)) for key, field, parse in key_parsers}
    )
    return keyed.withColumn("reason", reason)


def _is_accepted() -> Column:
    return F.col("reason").isNull()


def stage_lines(lines: DataFrame, dump: DumpSpec) -> DataFrame:
    """Return the valid, deduplicated lines in one lazy pass. Use `sift` to also get the rejects."""
    valid_lines = check_lines(lines, dump).filter(_is_accepted()).drop("reason")
    return first_per_key(valid_lines, dump.key, ["line_no"])


def sift(lines: DataFrame, dump: DumpSpec) -> DataFrame:
    """Return all lines with their rejection `reason`, which is null for accepted lines.

    Valid lines with a duplicate key also get `kept_line_no`, the number of the retained line. Only
    keys and line numbers are shuffled to find the few duplicate keys; the full rows are not.
    """
    checked = (
        lines
        if {*dump.key, "reason"} <= set(lines.columns)
        else check_lines(lines, dump)
    )
    duplicate_keys = scratch.materialize(
        checked.filter(_is_accepted())
        .groupBy(*dump.key)
        .agg(F.min("line_no").alias("kept_line_no"), F.count("*").alias("claims"))
        .filter(F.col("claims") > 1)
        .drop("claims")
    )
    kept_line_no = F.when(_is_accepted(), F.col("kept_line_no"))
    reason = F.coalesce(
        "reason", F.when(F.col("line_no") > kept_line_no, "repeated_key")
    )
    return skew_aware_join(checked, duplicate_keys, dump.key).withColumns(
        {"kept_line_no": kept_line_no, "reason": reason}
    )


def validate_all_dumps(lines: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Check that every dump has its required columns, then run `sift` on each."""
    for dump in DUMPS:
        require_columns(lines[dump.name], dump.name, ["line_no", *dump.fields])
    spark = lines[DUMPS[0].name].sparkSession
    return in_parallel(
        spark, {dump.name: partial(sift, lines[dump.name], dump) for dump in DUMPS}
    )


def materialize_validated(sifted: DataFrame, dump: DumpSpec) -> DataFrame:
    """Materialize the output of `sift`, so that accepted and rejected lines come from one pass.

    Only rejected lines retain `line_no` and the raw key text; accepted lines have just the numeric key.
    """
    audit_columns = {
        name: F.when(~_is_accepted(), F.col(name))
        for name in ("line_no", *dump.key_fields)
    }
    output_columns = ["line_no", *dump.fields, *dump.key, "reason", "kept_line_no"]
    return scratch.materialize(
        sifted.select(output_columns).withColumns(audit_columns), compression="zstd"
    )


def get_accepted_lines(sifted: DataFrame, dump: DumpSpec) -> DataFrame:
    """Return the accepted lines from the output of `sift`."""
    return sifted.filter(_is_accepted()).select("line_no", *dump.fields, *dump.key)


def _get_rejects_and_winners(sifted: Mapping[str, DataFrame]) -> DataFrame:
    """Return all rejects and the retained line of each duplicate key, with `fields` as an array."""
    return union_with_labels(
        {
            dump.name: sifted[dump.name]
            .filter(~_is_accepted() | F.col("kept_line_no").isNotNull())
            .select(
                "line_no",
                "reason",
                "kept_line_no",
                F.array(*dump.fields).alias("fields"),
            )
            for dump in DUMPS
        },
        "dump_name",
    )


def rejected(sifted: Mapping[str, DataFrame]) -> DataFrame:
    """Return `dump_name`, `line_no`, `reason`, `kept_line_no` and `fields` per rejected line."""
    return _get_rejects_and_winners(sifted).filter(~_is_accepted())


def explain_rejects(sifted: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rejected lines, flagging whether each duplicate is identical to the staged line."""
    rejects_and_retained = scratch.materialize(_get_rejects_and_winners(sifted))
    retained = rejects_and_retained.filter(_is_accepted()).select(
        "dump_name", "kept_line_no", F.col("fields").alias("kept_fields")
    )
    return skew_aware_join(
        rejects_and_retained.filter(~_is_accepted()),
        retained,
        ["dump_name", "kept_line_no"],
    ).select(
        "dump_name",
        "line_no",
        "reason",
        F.get("fields", 0).alias("first_field"),
        "kept_line_no",
        (F.col("fields") == F.col("kept_fields")).alias("same_values"),
    )


def stage_dumps(lines: Mapping[str, DataFrame], store: TableStore) -> Release:
    """Replace the seven staging tables and the rejects table in a single release."""
    with scratch.scope(store.spark):
        validated = validate_all_dumps(lines)
        tables = {
            dump.staging_table: get_accepted_lines(validated[dump.name], dump)
            for dump in DUMPS
        }
        return store.replace({REJECTS_TABLE: rejected(validated), **tables})


def count_staging_outcomes(release: Release) -> DataFrame:
    """Count the lines in a release's tables by dump and outcome (staged or rejection reason)."""
    spark = release.root.spark
    staged = {
        dump.name: release.read(dump.staging_table).select(
            F.lit("staged").alias("reason")
        )
        for dump in DUMPS
    }
    dump_names = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(staged))).alias("dump_name")
    )
    return (
        union_with_labels(staged, "dump_name")
        .unionByName(release.read(REJECTS_TABLE).select("dump_name", "reason"))
        .unionByName(dump_names, allowMissingColumns=True)
        .groupBy("dump_name")
        .agg(
            F.count("reason").alias("line_count"),
            *(
                F.count_if(F.col("reason") == name).alias(name)
                for name in ("staged", *REJECT_REASONS)
            ),
        )
    )
