"""Tests that interrupted or incremental jobs produce the same result as a single full run."""

import os
import shutil
from datetime import date, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marketframe.cli import discover_jobs
from marketframe.plans import ingest, streams
from marketframe.plans.end_to_end import run_end_to_end
from marketframe.sources.tables import SchemaError, read_table
from marketframe.storage import Database
from marketframe.storage.files import Location
from marketframe.storage.scratch import unique_scratch_name
from marketframe.storage.versions import VersionFolders
from marketframe.streaming.feeds import Feed, stream_files
from marketframe.streaming.live import (
    LiveBars,
    LiveFeatures,
    LiveForecastErrors,
    LiveWeeklyBars,
)
from marketframe.streaming.runner import start_updates
from tests.awkward import make_download, write_edge_case_tables
from tests.support import (
    Dataset,
    assert_same_rows,
    make_table_df,
    collect_column,
    weekdays,
    write_table,
)

STAGES = ("bars", "features", "returns", "forecast_comparison", "test_scores")


def feed(spark, table, *batches):
    """Update a live table with one batch of rows per input."""
    table.update(
        *(make_table_df(spark, name, rows) for name, rows in zip(table.inputs, batches))
    )


def fail_write_once(monkeypatch, table_name, version):
    """Make the given table version fail after its files are written, before it is committed."""
    original_add = VersionFolders.add

    def add_with_failure(self, write, **kwargs):
        def write_then_fail(path):
            write(path)
            if path.endswith(f"/{table_name}/table_version={version}"):
                raise RuntimeError("stopped on purpose")

        return original_add(self, write_then_fail, **kwargs)

    monkeypatch.setattr(VersionFolders, "add", add_with_failure)


def test_restart_reads_only_unprocessed_files_regardless_of_mtime(
    spark, tmp_path, database
):
    for index, day in enumerate(weekdays(3)):
        write_table(
            tmp_path, "price_bars", [make_download("A", day, 1.0)], part=f"day{index}"
        )
    streams.stream_price_upsert(
        spark, str(tmp_path), database=database, feed=Feed(batch_bytes=1)
    )
    correction = make_download("A", weekdays(1)[0], 2.0, fetch_id=2)
    write_table(tmp_path, "price_bars", [correction], part="correction")
    last_year = datetime.now().timestamp() - 365 * 86_400
    os.utime(
        tmp_path / "price_bars.parquet" / "correction.parquet", (last_year, last_year)
    )
    bars_df = streams.stream_price_upsert(
        spark, str(tmp_path), database=database, feed=Feed()
    )
    assert collect_column(bars_df, "close") == [2, 1, 1]
    assert database.versioned("live_bars").history() == [1, 2, 3, 4]
    with pytest.raises(ValueError, match="another kind of feed"):
        streams.stream_price_upsert(spark, str(tmp_path), database=database)


def test_resumed_stream_scores_all_rows_with_latest_model(spark, tmp_path, database):
    for model_id, days in enumerate((weekdays(60)[:58], weekdays(60)[58:]), start=1):
        model = {
            "model_id": model_id,
            "symbol": "A",
            "intercept": model_id / 10,
            "terms": [],
        }
        write_table(tmp_path, "saved_models", [model], part=str(model_id))
        bars = [make_download("A", day, 1.0) for day in days]
        write_table(tmp_path, "price_bars", bars, part=str(model_id))
        scores_df = streams.stream_scoring(
            spark, str(tmp_path), database=database, feed=Feed()
        )
    assert scores_df.select("model_id", "predictions").collect() == [(2, 0.2)] * 60


@pytest.mark.parametrize(
    "job", ["score_test_split", "compare_forecast_to_actual", "run_end_to_end"]
)
def test_detects_modified_input_with_same_file_size(
    spark, awkward, tmp_path, database, job
):
    shutil.copytree(
        awkward.path, tmp_path / "data", ignore=lambda *_: ["price_bars.parquet"]
    )
    bars = pq.read_table(f"{awkward.path}/price_bars.parquet")
    data_dir = tmp_path / "data"
    part_file = data_dir / "price_bars.parquet" / "part.parquet"
    part_file.parent.mkdir()

    file_sizes, results = set(), []
    for closes in (bars["close"], pc.add(bars["close"], 1)):
        updated_bars = bars.set_column(
            bars.schema.get_field_index("close"), "close", closes
        )
        pq.write_table(
            updated_bars, part_file, compression="none", use_dictionary=False
        )
        file_sizes.add(part_file.stat().st_size)
        results.append(
            discover_jobs()[job](spark, str(data_dir), database=database).toArrow()
        )
        assert_same_rows(results[-1], Dataset(data_dir).expected(job))
    assert len(file_sizes) == 1 and results[0] != results[1]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (ingest.load_price_history, {}),
        (run_end_to_end, {}),
        (streams.stream_price_upsert, {}),
        (streams.stream_price_upsert, {"feed": Feed()}),
    ],
)
def test_schema_mismatch_in_one_file_fails_job_before_writing(
    spark, tmp_path, job, options
):
    for table_name in ("peer_bars", "macro_releases", "forecasts", "saved_models"):
        write_table(tmp_path, table_name, [])
    for part in ("a", "b", "d"):
        write_table(
            tmp_path, "price_bars", [make_download("A", weekdays(1)[0], 1.0)], part=part
        )
    bars_dir = tmp_path / "price_bars.parquet"
    pq.write_table(
        pq.read_table(bars_dir).drop_columns("close"), bars_dir / "c late.parquet"
    )
    database = Database(spark, unique_scratch_name(), str(tmp_path / "database"))
    with pytest.raises(Exception, match=r"c late\.parquet: close is missing"):
        job(spark, str(tmp_path), database=database, **options)
    assert not list(tmp_path.glob("database/**/*.parquet"))


def test_stream_reprocesses_overwritten_input_file(spark, tmp_path, database):
    for num_days in (2, 4):
        write_table(
            tmp_path,
            "price_bars",
            [make_download("A", day, 1.0) for day in weekdays(num_days)],
        )
        bars_df = streams.stream_price_upsert(spark, str(tmp_path), database=database)
        assert bars_df.count() == num_days


def test_running_stream_picks_up_new_files(spark, tmp_path, database):
    bars, (monday, tuesday) = LiveBars(database, "bars"), weekdays(2)
    write_table(
        tmp_path, "price_bars", [make_download("A", monday, 1.0)], part="monday"
    )
    bars_dir = tmp_path / "price_bars.parquet"
    stream = stream_files(spark, str(bars_dir), "price_bars")
    query = start_updates(
        bars, {"price_bars": stream}, database.path("progress"), every="1 second"
    )
    try:
        query.processAllAvailable()
        write_table(
            tmp_path, "price_bars", [make_download("A", tuesday, 2.0)], part="_hidden"
        )
        (bars_dir / "_hidden.parquet").rename(bars_dir / "tuesday.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_column(bars.read(), "close") == [1, 2]


def test_late_bars_and_releases_rewrite_only_affected_rows(spark, database):
    days = weekdays(400)
    features = LiveFeatures(database, "features", ["M"])

    def update_and_count(bars=(), releases=()):
        feed(spark, features, bars, releases)
        latest_version = features.table.current_version()
        return (
            features.table.candidates()
            .where(f"table_version = {latest_version}")
            .count()
        )

    halted_bars = [make_download("HALTED", day, 10.0) for day in days[:3]]
    assert (
        update_and_count(
            [*halted_bars, *(make_download("BUSY", day, 5.0) for day in days)]
        )
        == 403
    )
    assert update_and_count([make_download("HALTED", days[-1], 15.0)]) == 2
    published_at = datetime.fromisoformat(str(days[-2]))
    release = {
        "series_id": "M",
        "realtime_start": published_at,
        "date": days[0],
        "value": 7.0,
    }
    assert update_and_count(releases=[release]) == 3
    assert update_and_count([make_download("BUSY", days[30], 6.0, fetch_id=2)]) == 2

    halted_df = (
        features.read()
        .where("symbol = 'HALTED'")
        .orderBy("date")
        .select("returns", "value_m")
    )
    assert halted_df.collect() == [(0, None), (0, None), (0.5, None), (None, 7)]


def test_release_between_two_bars_still_updates_earlier_bar(spark, database):
    (monday, tuesday, wednesday), features = weekdays(3), LiveFeatures(
        database, "features", ["M"]
    )
    feed(spark, features, [make_download("A", monday, 10.0)], [])
    published_at = datetime.fromisoformat(str(tuesday))
    release = {
        "series_id": "M",
        "realtime_start": published_at,
        "date": monday,
        "value": 7.0,
    }
    feed(spark, features, [make_download("A", wednesday, 15.0)], [release])
    assert collect_column(features.read(), "returns") == [0.5, None]


def test_correction_can_remove_monthly_forecast_errors(spark, database):
    errors = LiveForecastErrors(database, "errors")
    prev_day = date(2024, 1, 31)
    day = date(2024, 2, 1)
    forecast = {
        "run_id": 1,
        "symbol": "A",
        "trained_to": prev_day,
        "date": day,
        "returns": 0.25,
    }

    def update_and_collect(forecasts=(), bars=()):
        feed(spark, errors, forecasts, bars)
        return errors.read().collect()

    assert update_and_collect([forecast], [make_download("A", day, 15.0)]) == []
    assert update_and_collect(bars=[make_download("A", prev_day, 10.0)]) == [
        ("A", day, 1, 0.25, -0.25)
    ]
    assert (
        update_and_collect(bars=[make_download("A", prev_day, None, fetch_id=2)]) == []
    )


def test_pipeline_resumes_and_reruns_only_changed_stages(
    spark, awkward, tmp_path, monkeypatch
):
    write_edge_case_tables(tmp_path)

    def run_pipeline():
        """Run the pipeline under a new database name to simulate losing the catalog."""
        database = Database(spark, unique_scratch_name(), str(tmp_path / "warehouse"))
        summary_df = run_end_to_end(spark, str(tmp_path), database=database)
        return summary_df, [database.versioned(stage).history() for stage in STAGES]

    fail_write_once(monkeypatch, "returns", version=1)
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        run_pipeline()
    summary_df, versions = run_pipeline()
    assert_same_rows(summary_df, awkward.expected("run_end_to_end"))
    assert versions == [[1], [1], [2], [1], [1]]

    write_table(tmp_path, "saved_models", [])
    assert run_pipeline()[1] == [[1], [1], [2], [1], [1, 2]]


def test_nothing_is_written_if_any_input_is_malformed(spark, tmp_path, database):
    write_edge_case_tables(tmp_path)
    (tmp_path / "saved_models.parquet").write_bytes(
        (tmp_path / "holidays.parquet").read_bytes()
    )
    with pytest.raises(SchemaError, match="model_id is missing"):
        run_end_to_end(spark, str(tmp_path), database=database)
    assert Location(spark, database.location).children() == []
