"""Edge-case tests for jobs, using inputs small enough to compute the expected results by hand."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from marketframe.cli import discover_jobs
from marketframe.models.promotion import mark_promotions
from marketframe.sources.frames import create_local_df
from tests.awkward import make_download
from tests.support import assert_same_rows, weekdays, write_table

DAYS = weekdays(80)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the input tables and runs a job on them.

    Price bars are built from ``closes``, which maps each symbol to its closing prices on
    consecutive weekdays.
    """

    def run_job(job_name, closes, days=DAYS, database=None, **tables):
        bars = [
            make_download(symbol, *bar)
            for symbol, prices in closes.items()
            for bar in zip(days, prices)
        ]
        for table, rows in {"price_bars": bars, **tables}.items():
            write_table(tmp_path, table, rows)
        options = {"database": database} if database else {}
        return discover_jobs()[job_name](spark, str(tmp_path), **options)

    return run_job


def forecast(day, returns, run_id=1, trained_to=DAYS[0]):
    return dict(
        run_id=run_id, symbol="A", trained_to=trained_to, date=day, returns=returns
    )


def model(model_id, symbol, intercept, *terms):
    term_structs = [{"feature": feature, "weight": weight} for feature, weight in terms]
    return {
        "model_id": model_id,
        "symbol": symbol,
        "intercept": intercept,
        "terms": term_structs,
    }


def release(series_id, published_at, period, value):
    realtime_start = datetime.fromisoformat(str(published_at))
    return {
        "series_id": series_id,
        "realtime_start": realtime_start,
        "date": period,
        "value": value,
    }


def event(event_id, day, announced_on=None, kind="earnings"):
    return dict(
        event_id=event_id, symbol="A", date=day, kind=kind, announced_on=announced_on
    )


def test_forecasts_join_only_validation_bars_but_mean_uses_all_validation_bars(run):
    closes = [1.0] * 14 + [2.0, 3.0, None] + [9.0] * 3
    days = [DAYS[13], DAYS[14], DAYS[14], DAYS[14] + timedelta(1), DAYS[16], DAYS[17]]
    forecasts = [forecast(day, 0.1) for day in days]
    result_df = run("compare_forecast_to_actual", {"A": closes}, forecasts=forecasts)
    expected = [
        ("A", 1, DAYS[i], 0.1, None, None, actual, 0.75)
        for i, actual in ((14, 1.0), (16, None))
    ]
    assert_same_rows(result_df, expected)


def test_latest_model_predicts_from_previous_bar(run):
    models = [
        model(1, "repeated", 9.0),
        model(2, "repeated", 1.0, ("close", 0.5), ("close", 0.25)),
        model(3, "empty", 7.0),
        model(4, "unknown", 1.0, ("Close", 1.0)),
        model(5, "null", 1.0, ("close", None)),
    ]
    predictions = {
        "repeated": 2.5,
        "empty": 7.0,
        "unknown": None,
        "null": None,
        "none": None,
    }
    result_df = run(
        "score_test_split", dict.fromkeys(predictions, [2.0, 3.0]), saved_models=models
    )
    model_ids = zip(predictions, (2, 3, 4, 5, None))
    assert_same_rows(
        result_df,
        [
            (symbol, DAYS[1], model_id, 0.5, predictions[symbol])
            for symbol, model_id in model_ids
        ],
    )


def test_model_selection_prefers_mean_on_ties_and_excludes_short_histories(run):
    closes = {"flat": [1.0] * 45, "late": [1.0] * 30 + [2.0] * 15, "short": [1.0] * 44}
    errors = {"flat": (0, 0, 0), "late": (2 / 6, 1 / 6, 6**-0.5)}
    model_names = ("mean", "trend", "weekday")
    expected = [
        (symbol, name, 6, *errors[symbol], name == "mean")
        for symbol in errors
        for name in model_names
    ]
    assert_same_rows(run("select_best_model", closes), expected)


def test_conformal_interval_requires_nine_calibration_errors(run):
    trained_to = DAYS[9] - timedelta(50)
    returns = dict(zip(DAYS, [*np.arange(10) / 16, -9 / 16, 1.0, 0.0]))
    forecasts = [
        forecast(day, predicted, 1, trained_to) for day, predicted in returns.items()
    ]
    forecasts += [forecast(day, returns[day], 2, trained_to) for day in DAYS[2:11]]
    assert_same_rows(
        run("conformal_intervals", {"A": [1.0] * 12}, forecasts=forecasts * 2),
        [
            ("A", 1, DAYS[10], 9, -9 / 16, -18 / 16, 0, 0, True),
            ("A", 1, DAYS[11], 9, 1, 7 / 16, 25 / 16, 0, False),
            ("A", 1, DAYS[12], 9, 0, -9 / 16, 9 / 16, None, None),
            ("A", 2, DAYS[10], 8, -9 / 16, None, None, 0, None),
        ],
    )


def test_retraining_skips_blocks_with_too_few_rows_or_constant_feature(run):
    # Returns alternate between 1 and -0.5, except the last, which is 3 against a prediction of 1.
    closes = {"zigzag": [1.0, 2.0] * 19 + [1.0, 4.0], "flat": [1.0] * 80}
    expected = [
        ("zigzag", 1, training_window, 8, (4 / 8) ** 0.5)
        for training_window in ("all", "recent")
    ]
    assert_same_rows(run("retraining_backtest", closes), expected)


def test_event_distance_ignores_future_events_until_announced(run):
    saturday = DAYS[4] + timedelta(1)
    events = [
        event(1, DAYS[1]),
        event(2, saturday, DAYS[0]),
        event(3, saturday, DAYS[3]),
    ]
    events += [
        event(4, DAYS[10], DAYS[2]),
        event(5, None, DAYS[0]),
        event(6, DAYS[0], kind="cash"),
    ]
    distances = [(None, None), (0, None), (1, 12), (2, 2), (3, 1), (2, 7)]
    expected = [
        ("A", day, *distance_pair, None, None)
        for day, distance_pair in zip(DAYS, distances)
    ]
    assert_same_rows(
        run("event_distance", {"A": [1.0] * 6}, corporate_events=events), expected
    )


def test_lookahead_audit_counts_leaks_and_mismatches_separately(run):
    releases = [
        release("M", DAYS[1], DAYS[0], 5.0),
        release("M", DAYS[3], DAYS[0], 8.0),
        release("VOID", DAYS[0], DAYS[0], None),
    ]
    result_df = run("lookahead_audit", {"A": [1.0] * 4}, macro_releases=releases * 2)
    assert_same_rows(
        result_df, [("A", "M", 4, 3, 2, 2.0), ("A", "VOID", 4, 0, 0, None)]
    )


def test_tied_values_are_assigned_to_same_quintile(run):
    releases = [
        release("JOBLESS", DAYS[i], DAYS[i], value) for i, value in ((1, 3.0), (5, 4.0))
    ]
    result_df = run(
        "conditional_stats", {"A": [1.0, 1, 2, 2, 2, 2, 1]}, macro_releases=releases
    )
    buckets = [(1, 2020, 4, 0.25, 0.5, 0, 1), (5, 2020, 1, -0.5, None, -0.5, -0.5)]
    assert_same_rows(result_df, [("JOBLESS", *bucket) for bucket in buckets])


def test_recession_flag_uses_out_of_order_period_only_from_its_release_date(run):
    observations = [(0, 1, 9.0), (0, 4, 8.0), (1, 10, 7.0), (2, 7, 6.0)]
    releases = [
        release("REALOUTPUT", DAYS[i], date(2019, month, 1), value)
        for i, month, value in observations
    ]
    expected_flags = [
        (None, None),
        (date(2019, 10, 1), True),
        (date(2019, 10, 1), False),
    ]
    result_df = run("recession_flag", {"A": [1.0] * 3}, macro_releases=releases)
    assert_same_rows(
        result_df,
        [
            ("A", day, *period_and_flag)
            for day, period_and_flag in zip(DAYS, expected_flags)
        ],
    )


def test_promotes_only_best_model_that_beats_mean_baseline(run, database):
    closes = dict.fromkeys("AB", [1.0] * 7 + [2.0] * 3)
    models = [
        model(1, "A", 3.0),
        model(2, "A", 1.0),
        model(3, "A", 1.0),
        model(4, "A", None),
    ]
    models += [model(5, "B", -1.0), model(6, "no bars", 1.0)]
    result_df = run("promote_saved_models", closes, DAYS, database, saved_models=models)
    assert_same_rows(
        result_df,
        [
            (1, "A", 1, 1, 2, 2, 2, True, False),
            (2, "A", 1, 0, 0, 0, 2, True, True),
            (3, "A", 1, 0, 0, 0, 2, False, False),
            (4, "A", 0, None, None, None, None, False, False),
            (5, "B", 1, 2, 2, 2, 2, True, False),
            (6, "no bars", 0, None, None, None, None, False, False),
        ],
    )
    assert [row.model_id for row in database.table("promoted_models").collect()] == [2]


def test_promotions_are_independent_of_block_size(spark):
    scores = np.random.default_rng(1).integers(0, 30, 60) / 20
    rows = [
        (model_id, "A", score if model_id % 7 else None, 1.0)
        for model_id, score in enumerate(scores)
    ]
    schema = "model_id LONG, symbol STRING, smape DOUBLE, baseline_smape DOUBLE"
    metrics_df = create_local_df(spark, rows, schema)
    assert_same_rows(
        mark_promotions(metrics_df, ids_per_block=4), mark_promotions(metrics_df)
    )


def test_feature_store_uses_only_completed_periods_even_without_prices(run, database):
    result_df = run(
        "build_feature_store",
        {"A": [1.0] * 5},
        database=database,
        corporate_events=[event(i, DAYS[i]) for i in (0, 2, 4)],
        peer_bars=[make_download("COM1=F", DAYS[i], 10.0 * i) for i in (0, 1, 2)],
        macro_releases=[],
    )
    assert_same_rows(
        result_df.select("date", "cost_com1"),
        list(zip(DAYS, [None, None, 15, 15, None])),
    )
    for feature_group in ("economy", "market", "financials", "calendar"):
        assert database.table(f"features_{feature_group}").count() == 5
