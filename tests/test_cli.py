import shutil
from pathlib import Path

import pytest

from tablemill.cli import get_batch_jobs, main
from tests.support import assert_rows_equal


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_batch_jobs())
    assert all(job.__doc__ for job in get_batch_jobs().values())


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "arguments",
    [
        "run no_such_job data",
        "run title_overview data --target t",
        "stream ratings a t",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())


def test_load_csv_round_trip(spark, tmp_path):
    (tmp_path / "in.csv").write_text("size:0\n1:0\n2.5:0\n")
    load_options = [
        "--table",
        "a b",
        "--type",
        "Size=REAL",
        "--delimiter",
        ":",
        "--header",
    ]
    main(["load-csv", f"{tmp_path}/in.csv", f"{tmp_path}/t", *load_options])
    main(["read-loaded", f"{tmp_path}/t", "A_B", "--output", f"{tmp_path}/o"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/o").select("Size"), [(1.0,), (2.5,)]
    )


@pytest.mark.usefixtures("spark")
def test_build_catalogue_prints_export_path(odd_folder, tmp_path, capsys):
    main(["build-catalogue", f"{odd_folder}/site_pages.parquet", str(tmp_path)])
    assert list(Path(capsys.readouterr().out.strip()).glob("*.csv"))
