"""Tests for reading, validating and deduplicating input data."""

from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from marketframe.plans import ingest
from marketframe.sources.frames import ingest_frame
from marketframe.sources.prices import daily_bars
from marketframe.sources.schemas import DOWNLOADS_SCHEMA
from marketframe.sources.tables import SchemaError, read_files, read_table
from tests.awkward import make_download
from tests.support import assert_same_rows, write_table


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_downloads_round_trip_in_every_format(spark, market, tmp_path, file_format):
    downloads_df = read_table(spark, market.path, "price_bars")
    path = str(tmp_path / "copy")
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    downloads_df.write.save(
        path, file_format, header=True, timestampFormat=timestamp_format
    )
    assert_same_rows(
        read_files(spark, path, DOWNLOADS_SCHEMA, file_format), downloads_df
    )


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    holidays = pa.table({"country": ["US"], "date": ["2024-01-01"]})
    pq.write_table(holidays, tmp_path / "holidays.parquet")
    with pytest.raises(SchemaError, match="date is string, not date; name is missing"):
        read_table(spark, str(tmp_path), "holidays")


def test_rejects_csv_with_reordered_columns(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("close,open\n1,2\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_files(spark, str(tmp_path), "open DOUBLE, close DOUBLE", "csv").collect()


def test_start_date_uses_local_time_and_unknown_time_zones_are_dropped(spark, tmp_path):
    start_date = date(2017, 1, 1)
    prev_day = date(2016, 12, 31)
    rows = [
        make_download("EARLIEST", start_date, 1.0, tz="Pacific/Kiritimati"),
        make_download("LATEST", prev_day, 2.0, ts=datetime(2017, 1, 1, 4, tzinfo=UTC)),
        make_download("LOST", start_date, 3.0) | {"tz": "Mars/Olympus"},
        make_download("UNWANTED", start_date, 4.0),
    ]
    write_table(tmp_path, "price_bars", rows)
    write_table(tmp_path, "peer_bars", [])
    bars_df = ingest.load_price_history(
        spark, str(tmp_path), symbols=["EARLIEST", "LATEST", "LOST"]
    )
    assert bars_df.select("symbol", "date").collect() == [("EARLIEST", start_date)]


def test_release_date_range_is_inclusive(spark, tmp_path):
    timestamps = [
        datetime(2024, 1, day, hour) for day, hour in ((1, 23), (2, 0), (3, 23), (4, 0))
    ]
    rows = [
        {"series_id": "M", "realtime_start": ts, "date": date(2020, 1, 1)}
        for ts in timestamps
    ]
    write_table(tmp_path, "macro_releases", rows)
    write_table(tmp_path, "regional_releases", [rows[1] | {"series_id": "OTHER"}])
    date_range = {"start": date(2024, 1, 2), "as_of": date(2024, 1, 3)}
    history_df = ingest.load_release_history(
        spark, str(tmp_path), series=["M"], **date_range
    )
    assert sorted(row.realtime_start for row in history_df.collect()) == list(
        date_range.values()
    )


def test_rejected_files_and_lines_are_quarantined_with_reason(spark, awkward, database):
    bars_df = ingest.load_price_files(spark, awkward.path, database=database)
    assert sorted(bars_df.select("date", "close", "volume", "file_id").collect()) == [
        (date(2024, 1, 4), -25.0, 2**33, 1),
        (date(2024, 1, 5), None, None, 0),
        (date(2024, 1, 9), 0.5, None, 1),
    ]
    rejects_df = database.table("file_rejects").select(
        "file_id", "line_number", "reason"
    )
    assert sorted(rejects_df.collect()) == [
        (0, 3, "invalid date"),
        (0, 7, "invalid date"),
        (0, 8, "wrong number of fields"),
        (1, 6, "invalid date"),
        (1, 7, "invalid date"),
        (2, 1, "colliding column names"),
        (3, 1, "no close column"),
        (4, 1, "no date column"),
        (6, 1, "empty file"),
        (7, 1, "empty file"),
    ]


def test_bars_failing_quality_checks_are_saved_with_reasons(spark, tmp_path, database):
    day = date(2024, 1, 4)
    rows = [
        make_download("GOOD", day, 1.0),
        make_download("BAD", day, -1.0, high=-2.0, volume=None),
    ]
    write_table(tmp_path, "price_bars", rows)
    ingest.price_quality_report(spark, str(tmp_path), database=database)
    assert database.table("failing_bars").select("symbol", "reasons").collect() == [
        ("BAD", ["missing_values", "nonpositive_prices", "broken_ranges"])
    ]


def test_pandas_download_converts_to_bars_with_local_dates(spark):
    index = pd.date_range("2024-01-04", periods=2, tz="Asia/Tokyo", name="Date")
    prices = dict.fromkeys(("Open", "High", "Low", "Close"), [1.5, np.nan])
    pdf = pd.DataFrame(
        {**prices, "Volume": 7, "Dividends": np.inf, "Stock Splits": 0.0}, index
    )
    assert_same_rows(
        daily_bars(ingest_frame(spark, pdf, symbol="ACME.T", fetch_id=1)),
        [
            ("ACME.T", date(2024, 1, 4), 1.5, 1.5, 1.5, 1.5, 7, None, 0.0),
            ("ACME.T", date(2024, 1, 5), None, None, None, None, 7, None, 0.0),
        ],
    )
    assert ingest_frame(spark, pdf.tz_localize(None)).first().date == date(2024, 1, 4)
