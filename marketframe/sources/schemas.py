"""Declared schemas of the input tables."""

BAR_VALUE_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "dividends",
    "stock_splits",
)

DOWNLOADS_SCHEMA = """
    symbol STRING, ts TIMESTAMP, tz STRING,
    open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT,
    dividends DOUBLE, stock_splits DOUBLE,
    fetch_id BIGINT, fetched_at TIMESTAMP
"""

PRICE_FILES_SCHEMA = "file_id BIGINT, symbol STRING, saved_at TIMESTAMP, body STRING"

RELEASES_SCHEMA = (
    "series_id STRING, realtime_start TIMESTAMP_NTZ, date DATE, value DOUBLE"
)

CORPORATE_EVENTS_SCHEMA = """
    event_id BIGINT, symbol STRING, date DATE, kind STRING, amount DOUBLE, announced_on DATE
"""

FORECASTS_SCHEMA = """
    run_id BIGINT, symbol STRING, trained_to DATE, date DATE,
    returns DOUBLE, returns_lower DOUBLE, returns_upper DOUBLE
"""

SAVED_MODELS_SCHEMA = """
    model_id BIGINT, symbol STRING, saved_at TIMESTAMP, intercept DOUBLE,
    terms ARRAY<STRUCT<feature: STRING, weight: DOUBLE>>
"""

INSTRUMENTS_SCHEMA = """
    symbol STRING, name STRING, country STRING, industry_id BIGINT, series_id STRING,
    summary STRING
"""

HOLIDAYS_SCHEMA = "country STRING, date DATE, name STRING"

TABLE_SCHEMAS = {
    "price_bars": DOWNLOADS_SCHEMA,
    "peer_bars": DOWNLOADS_SCHEMA,
    "price_files": PRICE_FILES_SCHEMA,
    "macro_releases": RELEASES_SCHEMA,
    "regional_releases": RELEASES_SCHEMA,
    "corporate_events": CORPORATE_EVENTS_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
    "saved_models": SAVED_MODELS_SCHEMA,
    "instruments": INSTRUMENTS_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
}
