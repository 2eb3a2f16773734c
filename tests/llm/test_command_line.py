import pytest

from tablemill.llm.__main__ import main
from tests.llm.corpus import SCHEMA, edge_case_documents
from tests.support import write_parquet


def test_job_writes_output(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", SCHEMA, edge_case_documents())
    main(["shard_assignment", str(tmp_path), f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(edge_case_documents())


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "repeated_passages" in capsys.readouterr().out
