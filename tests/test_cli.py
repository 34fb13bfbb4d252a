import os

import pytest

from tablewright.cli import main


@pytest.fixture
def small_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_lists_jobs_with_descriptions(capsys):
    main([])
    listing = capsys.readouterr().out
    assert (
        "clean_table" in listing
        and "model-ready" in listing
        and "usable_vectors" not in listing
    )


def test_job_writes_outputs_and_result(spark, small_tables, tmp_path):
    main(
        [
            "linear_fit",
            small_tables,
            "--output",
            f"{tmp_path}/out",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").count() == 6
        and (tmp_path / "out/model/state.json").exists()
    )


def test_rejects_output_option_for_job_without_outputs(small_tables, capsys):
    with pytest.raises(SystemExit):
        main(["value_counts", small_tables, "--output", "anywhere"])
    assert "stores nothing" in capsys.readouterr().err
