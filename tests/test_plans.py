"""Tests for the physical plans of batch jobs, including their intermediate writes."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tablemill.cli import get_batch_jobs


@pytest.fixture
def plans_of(spark, odd_folder, monkeypatch, capsys):
    def explain_and_get_writer(df, get_writer=DataFrame.write.fget):
        df.explain("formatted")
        return get_writer(df)

    def capture_plans(job_name):
        get_batch_jobs()[job_name](spark, odd_folder).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrame, "write", property(explain_and_get_writer))
    return capture_plans


@pytest.mark.parametrize("job", ["director_cast_pairs"])
def test_plans_have_no_single_partition_python_udf_or_cross_join(plans_of, job):
    plans = plans_of(job)
    assert plans.count("Physical Plan") > 3
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|MapInArrow", plans
    )


def test_report_prunes_unused_columns(plans_of):
    read_schemas = " ".join(re.findall("ReadSchema: .*", plans_of("career_clusters")))
    assert (
        "category" in read_schemas
        and "characters" not in read_schemas
        and "job" not in read_schemas
    )
