import gzip

import pytest

from tablemill import twins
from tablemill.plans.films import staging
from tablemill.plans.films.model import TABLE_CONSTRAINTS, Model
from tablemill.plans.films.readers import LegacyReaders
from tablemill.plans.films.views import Films
from tests.support import (
    utc_timestamp,
    read_parquet,
    collect_sorted_rows,
    write_parquet,
)


@pytest.fixture
def source(odd_folder, tmp_path):
    """Write each edge-case dump as two gzipped TSV part files, without using Spark."""
    (tmp_path / "dumps").mkdir()
    for dump in staging.DUMPS:
        rows = sorted(
            read_parquet(odd_folder, dump.name), key=lambda row: row["line_no"]
        )
        lines = [_to_tsv_line([row[field] for field in dump.fields]) for row in rows]
        for part, part_lines in enumerate((lines[:3], lines[3:])):
            content = "".join(["any header\n", *part_lines]).encode()
            (tmp_path / f"dumps/{dump.file_stem}.{part}.tsv.gz").write_bytes(
                gzip.compress(content)
            )
    return tmp_path / "dumps"


def _to_tsv_line(values):
    while values[-1] is None:
        values.pop()
    return "\t".join("\\N" if value is None else value for value in values) + "\n"


def write_input_tables(source_dir, folder):
    """Convert the TSV dumps to Parquet input tables for the reference SQL queries."""
    for dump in staging.DUMPS:
        part_files = sorted(source_dir.glob(f"{dump.file_stem}.*"))
        lines = [
            line
            for part_file in part_files
            for line in gzip.decompress(part_file.read_bytes())
            .decode()
            .split("\n")[1:-1]
        ]
        rows = [(line_no, *line.split("\t")) for line_no, line in enumerate(lines, 1)]
        write_parquet(folder / f"{dump.name}.parquet", dump.schema, rows)
    return str(folder)


def test_model_declares_21_tables_and_24_foreign_keys():
    assert (
        len(TABLE_CONSTRAINTS),
        sum(len(constraints.parents) for constraints in TABLE_CONSTRAINTS.values()),
    ) == (21, 24)


def test_legacy_readers_reproduce_lossy_parsing(spark, odd_folder):
    model = Model(Films(Films.from_tables(spark, odd_folder).staged, LegacyReaders()))
    start_years = dict(
        collect_sorted_rows(model.title().select("title_id", "start_year"))
    )
    assert (start_years[2], start_years[10], start_years[4]) == (0, 19, None)
    assert (2, 6.0, 1) in collect_sorted_rows(model.title_rating())
    assert ",C,\\N,D, D" in dict(collect_sorted_rows(model.genre())).values()
    assert "\\N" in dict(collect_sorted_rows(model.profession())).values()
    characters = {
        name
        for title_id, _, name in collect_sorted_rows(model.principal_character())
        if title_id == 1
    }
    assert {"Ann, the Pilot", 'The \\"Kid\\"', "a", "b", ""} < characters
    assert collect_sorted_rows(model.films.crew)[:3] == [
        (1, [1], [2]),
        (2, [1], []),
        (3, [], []),
    ]
