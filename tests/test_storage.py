"""Tests for saving, overwriting, rolling back and upserting into tables."""

import os
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from marketframe.plans import datasets, ingest
from marketframe.sources.frames import create_local_df
from marketframe.storage import (
    Database,
    UpsertTable,
    VersionedTable,
    keyed,
    materialize,
    release,
)
from marketframe.storage.scratch import unique_scratch_name, get_checkpoint_dir
from tests.awkward import make_download
from tests.support import (
    assert_same_rows,
    make_series_df,
    collect_column,
    weekdays,
    write_table,
)


def make_failing_df(df):
    """Return a DataFrame with the same schema as ``df`` that raises an error when evaluated."""
    return df.where(raise_error(lit("stopped on purpose")).isNull())


def test_save_overwrites_rows_schema_and_description(spark, database):
    database.save("Prices", spark.range(3), "First.")
    database.save(
        "prices", spark.range(1).selectExpr("'x' AS name"), "It's the second."
    )
    qualified_name = database.qualified("prices")
    assert spark.sql(f"SELECT * FROM {qualified_name.upper()}").collect() == [("x",)]
    assert spark.catalog.getTable(qualified_name).description == "It's the second."


def test_rollback_adds_version_and_preserves_history(spark, database):
    original_df = database.save("prices", spark.range(3), "First.")
    database.save("prices", spark.range(5), "Second.")
    assert database.restore("prices", 1).count() == original_df.count() == 3
    table = database.versioned("prices")
    assert [table.read(version).count() for version in table.history()] == [3, 5, 3]
    with pytest.raises(LookupError, match="no version 4"):
        table.read(4)


def test_failed_save_preserves_existing_table(spark, database):
    database.save("prices", spark.range(3), "First.")
    with pytest.raises(Exception, match="stopped on purpose"):
        database.save("prices", make_failing_df(spark.range(5)), "Never finished.")
    assert database.table("prices").count() == 3
    assert database.save("prices", spark.range(7), "Third.").count() == 7


def test_ignores_files_of_uncommitted_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.save(spark.range(3))
    spark.range(5).write.parquet(table.versions.path(2))
    assert (table.history(), table.read().count()) == ([1], 3)


def test_refuses_to_overwrite_managed_table(spark, database):
    spark.range(3).write.saveAsTable(database.qualified("theirs"))
    with pytest.raises(ValueError, match="refusing to replace"):
        database.save("theirs", spark.range(1), "Ours.")
    spark.catalog.refreshTable(database.qualified("theirs"))
    assert database.table("theirs").count() == 3
    assert not database.versioned("theirs").exists()


@pytest.mark.parametrize("name", ["../elsewhere", "a.b", "x; DROP", ""])
def test_rejects_unsafe_table_names(spark, database, name):
    with pytest.raises(ValueError, match="only letters"):
        database.save(name, spark.range(1), "Never stored.")


def test_reopened_database_uses_catalog_location(spark, tmp_path):
    name = unique_scratch_name()
    Database(spark, name, str(tmp_path / "my data")).save(
        "prices", spark.range(3), "First."
    )
    reopened = Database(spark, name)
    assert (
        reopened.versioned("prices").read().count()
        == reopened.table("prices").count()
        == 3
    )


def test_relative_location_resolves_to_same_path_in_catalog(spark, tmp_path):
    database = Database(spark, unique_scratch_name(), os.path.relpath(tmp_path))
    assert database.save("prices", spark.range(3), "First.").count() == 3
    assert (tmp_path / "prices").is_dir()


def test_upsert_keeps_highest_rank_across_replays_and_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], ["rank"], compact_after=2)
    steps = [
        ([("a", 2, "first")], {"a": "first"}),
        ([("a", 1, "too low"), ("b", 1, "new")], {"a": "first", "b": "new"}),
        ([("a", 1, "too low"), ("b", 1, "new")], {"a": "first", "b": "new"}),
        (
            [("a", 3, None), ("b", 1, "tied but later")],
            {"a": None, "b": "tied but later"},
        ),
        ([], {"a": None, "b": "tied but later"}),
    ]
    for rows, expected in steps:
        table.upsert(create_local_df(spark, rows, "key STRING, rank INT, text STRING"))
        assert sorted(table.read().select("key", "text").collect()) == list(
            expected.items()
        )
    assert table.candidates().groupBy("key").count().agg(F.max("count")).first()[0] <= 2
    table.compact()
    assert table.candidates().count() == 2
    assert table.read(2).count() == 2
    outcomes_df = table.read_with_outcome(since=1).select("key", "outcome")
    assert dict(outcomes_df.collect()) == {"a": "updated", "b": "inserted"}
    with pytest.raises(ValueError, match="do not match the schema"):
        table.upsert(spark.range(1))


@pytest.mark.parametrize(("broadcast_keys", "shuffled"), [(1000, 2), (0, 21)])
def test_late_correction_shuffles_and_compacts_only_affected_partition(
    spark, tmp_path, monkeypatch, broadcast_keys, shuffled
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", broadcast_keys)
    table = UpsertTable(spark, str(tmp_path), ["symbol", "date"], time="date")
    table.upsert(make_series_df(spark, "close", A=[1] * 600, B=[1] * 600))
    table.upsert(make_series_df(spark, "close", A=[9]))
    assert table.divide()[1].count() == shuffled

    compacted_version = table.compact()
    assert (
        table.candidates().where(f"table_version = {compacted_version}").count() == 20
    )
    assert table.divide()[1].isEmpty()
    assert (
        collect_column(table.read(), "close")
        == collect_column(table.read(2), "close")
        == [9] + [1] * 1199
    )
    assert collect_column(table.read_with_outcome(since=1), "outcome")[:2] == [
        "updated",
        "unchanged",
    ]


def test_rows_in_new_partition_are_reported_as_inserted(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["symbol", "date"], time="date")
    table.upsert(make_series_df(spark, "close", A=[1, 2, 3]))
    table.upsert(make_series_df(spark, "close", A=[None, 2, 9, *[4] * 40]).dropna())
    outcomes = collect_column(table.read_with_outcome(since=1), "outcome")
    assert outcomes == ["unchanged", "unchanged", "updated", *["inserted"] * 40]


def test_only_materialized_results_can_be_released(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(files[0])))
    assert all(file.exists() for file in files)
    release(materialized_df)
    assert not any(file.exists() for file in files)


def test_table_stays_readable_after_catalog_registration_failure(
    spark, database, monkeypatch
):
    def fail_create_table(*_):
        raise RuntimeError("stopped on purpose")

    database.save("prices", spark.range(3), "First.")
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.catalog), "createTable", fail_create_table)
        assert (
            database.save("prices", spark.range(4), "It's the same schema.").count()
            == 4
        )
        assert database.description("prices") == "It's the same schema."
        with pytest.raises(RuntimeError, match="stopped on purpose"):
            database.save("prices", spark.range(5).toDF("other"), "Another schema.")
    assert Database(spark, database.name).table("prices").select("other").count() == 5


def test_split_tables_roll_back_together(spark, tmp_path, database):
    days = weekdays(20)
    cutoff = datetime(2020, 6, 1, tzinfo=UTC)
    fetch_times = [cutoff.replace(month=5)] * 10 + [cutoff] * 10
    rows = [
        make_download("A", day, 1.0 + i) | {"fetched_at": fetch_times[i]}
        for i, day in enumerate(days)
    ]
    write_table(tmp_path, "price_bars", rows)
    result_df = datasets.rollback_return_splits(
        spark, str(tmp_path), database=database, fetched_before=cutoff
    )
    v1_df, v2_df, v3_df = (
        result_df.where(f"version = {n}").drop("version") for n in (1, 2, 3)
    )

    assert_same_rows(v3_df, v1_df)
    assert collect_column(v1_df, "split") == ["train"] * 7 + ["val"] + ["test"] * 2
    assert collect_column(v2_df, "log_returns")[:2] == [None, pytest.approx(0.693147)]
    assert result_df.select("description").distinct().count() == 6
    for split, count in (("train", 7), ("val", 1), ("test", 2)):
        split_df = spark.sql(f"SELECT * FROM {database.name}.returns_{split}")
        assert split_df.count() == count and "log_returns" not in split_df.columns
        assert database.description(f"returns_{split}").endswith("As of 2020-06-01.")
    assert database.restore("returns", 2).count() == 20


def test_materialize_writes_to_checkpoint_dir(spark):
    dir_name = Path(get_checkpoint_dir(spark)).name
    assert all(dir_name in path for path in materialize(spark.range(3)).inputFiles())


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_saving_splits_overwrites_tables_even_when_split_is_empty(
    spark, tmp_path, database
):
    for num_days, expected_counts in ((20, [14, 3, 3]), (1, [0, 0, 1])):
        write_table(
            tmp_path,
            "price_bars",
            [make_download("A", day, 1.0) for day in weekdays(num_days)],
        )
        saved_df = datasets.save_return_splits(spark, str(tmp_path), database=database)
        assert saved_df.count() == num_days
        tables = (
            f"{database.name}.Returns_{split}" for split in ("TRAIN", "val", "Test")
        )
        assert [
            spark.sql(f"SELECT * FROM {table}").count() for table in tables
        ] == expected_counts


def test_table_metadata(spark, data):
    column_types = {"symbol": "string", "date": "date", "volume": "bigint"}
    expected = [
        (
            f"returns_{split}",
            name,
            ordinal,
            column_types.get(name, "double"),
            len(pdf),
            null_count,
        )
        for split, pdf in data.frame("save_return_splits").groupby("split")
        for ordinal, (name, null_count) in enumerate(
            pdf.isna().sum().drop("split").items(), start=1
        )
    ]
    metadata = datasets.table_metadata(spark, data.path).toArrow()
    assert_same_rows(metadata.drop_columns("description"), expected)
    descriptions = (
        metadata.to_pandas()[["table_name", "description"]]
        .drop_duplicates()
        .description
    )
    assert len(descriptions) == len(set(filter(None, descriptions))) == 3


@pytest.mark.parametrize(
    "job", [ingest.upsert_price_history, datasets.refresh_feature_table]
)
def test_upsert_jobs_are_idempotent(spark, awkward, database, job):
    first_run, second_run = (
        job(spark, awkward.path, database=database).toArrow() for _ in range(2)
    )
    assert set(first_run["outcome"].to_pylist()) == {"inserted", "updated", "unchanged"}
    assert set(second_run["outcome"].to_pylist()) == {"unchanged"}
    assert_same_rows(
        second_run.drop_columns("outcome"), first_run.drop_columns("outcome")
    )
