"""Test the command-line interface."""

import pytest

from marketframe.cli import discover_jobs, main
from marketframe.storage.scratch import unique_scratch_name


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_jobs())
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_passes_options_and_writes_output(spark, awkward, tmp_path):
    database = unique_scratch_name()
    output_path = str(tmp_path / "result")
    options = [
        "--database",
        database,
        "--location",
        str(tmp_path / "db"),
        "--start",
        "2023-06-01",
    ]
    main(["run", "save_return_splits", awkward.path, "--output", output_path, *options])
    result = spark.read.parquet(output_path)
    assert str(result.agg({"date": "min"}).first()[0]) == "2023-06-01"
    assert (
        spark.table(f"{database}.returns_val").count()
        == result.where("split = 'val'").count()
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["rolling_stats", "data", "--horizon", "5"],
            "rolling_stats does not take --horizon",
        ),
        (
            ["load_price_files", "data", "--location", "x"],
            "--location needs --database",
        ),
    ],
)
def test_rejects_options_that_would_be_ignored(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert message in capsys.readouterr().err
