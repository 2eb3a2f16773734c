import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SCHEMA,
    check_and_collect_columns,
    create_input_df,
    edge_case_documents,
    generate_text,
)
from tests.support import write_parquet

BENCHMARK_TEXT = generate_text(50, 30)

# Synthetic documents: clean text, a near-duplicate with different casing, a benchmark leak and low-quality text.
SYNTHETIC_DOCUMENTS = [
    (20, generate_text(20, 3000), "aa", "news"),
    (21, generate_text(20, 3000).replace("ka", "KA") + " end", "aa", "news"),
    (
        22,
        f"{generate_text(22, 200)} {BENCHMARK_TEXT} {generate_text(23, 200)}",
        "aa",
        "news",
    ),
    (23, generate_text(24, 200).replace(" ", "$$$ "), "aa", "news"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    write_parquet(
        path / "documents.parquet",
        SCHEMA,
        [*edge_case_documents(), *SYNTHETIC_DOCUMENTS],
    )
    write_parquet(
        path / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, BENCHMARK_TEXT), (2, None)],
    )
    return str(path)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    assert check_and_collect_columns(
        stage(spark, create_input_df(spark, edge_case_documents()), folder)
    )
    assert stage(spark, create_input_df(spark, []), folder).isEmpty()
