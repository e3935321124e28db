"""Generators for small input tables that cover edge cases.

All values, including the corrupted ones, are synthetic test data.
"""

import math
from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, time, timedelta
from itertools import count
from pathlib import Path
from random import Random
from zoneinfo import ZoneInfo

import pandas as pd

from marketframe.universe import COMMODITIES, MACRO_SERIES, PEERS
from tests.support import weekdays, write_table

NEW_YORK = "America/New_York"
INVALID_VALUES = (None, math.nan, math.inf, -math.inf)

# These span the start date and the cutoff dates that jobs use to split earlier from later batches.
DAYS = weekdays(12, "2016-12-22") + weekdays(290, "2022-10-03")
CALENDAR_DAYS = list(pd.date_range("2023-02-25", periods=240).date)

ZONES = {
    "ACME": NEW_YORK,
    "acme": "Pacific/Auckland",
    "ACME ": "Asia/Kathmandu",
    "NIPPON.T": "Asia/Tokyo",
    "BÖRSE.DE": "Europe/Berlin",
    "O'NEIL`S": "America/Sao_Paulo",
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write all input tables, adding duplicate rows and shuffling those that allow duplicates."""
    rng = Random(seed)
    stocks = _generate_stock_closes(rng)
    tables_with_duplicates = {
        "price_bars": _generate_downloads(rng, stocks),
        "peer_bars": _generate_downloads(rng, _peers(rng)),
        "macro_releases": _releases(
            rng, (*MACRO_SERIES[:-1], "PEOPLE", "jobless", "VOID")
        ),
        "regional_releases": _releases(rng, ("NORTH", "north", "JOBLESS", "VOID")),
        "corporate_events": _generate_events(rng, [*ZONES, "FLAT", "UNTRADED"]),
        "forecasts": _forecasts(rng, [*stocks, "UNTRADED"]),
        "holidays": _holidays(rng),
    }
    for table, rows in tables_with_duplicates.items():
        rows = list(rows)
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        write_table(folder, table, rows)
    write_table(folder, "instruments", _generate_instruments(list(stocks)))
    write_table(folder, "saved_models", _generate_models(list(stocks)))
    write_table(folder, "price_files", _generate_price_files())


def make_download(
    symbol: str, day: date, close: float | None, fetch_id: int = 1, **overrides
) -> dict:
    """Build a raw price row stamped at local midnight (New York by default), fetched a day later."""
    timestamp = datetime.combine(
        day, time(), ZoneInfo(overrides.get("tz", NEW_YORK))
    ).astimezone(UTC)
    return {
        "symbol": symbol,
        "ts": timestamp,
        "tz": NEW_YORK,
        **dict.fromkeys(("open", "high", "low", "close"), close),
        "volume": 100,
        "dividends": 0.0,
        "stock_splits": 0.0,
        "fetch_id": fetch_id,
        "fetched_at": timestamp + timedelta(days=1),
        **overrides,
    }


def _random_walk(
    rng: Random, days: Sequence[date], dirt: float = 0.03
) -> dict[date, float | None]:
    """Generate random closes. ``dirt`` is the rate of both missing and invalid or non-positive ones."""
    closes, price = {}, rng.uniform(20, 200)
    for day in days:
        price *= math.exp(rng.gauss(0, 0.01 if day.month < 6 else 0.04))
        if rng.random() >= dirt:
            is_invalid = rng.random() < dirt
            closes[day] = (
                rng.choice((*INVALID_VALUES, 0.0, -5.0))
                if is_invalid
                else round(price, 2)
            )
    return closes


def _generate_stock_closes(rng: Random) -> dict[str, dict[date, float | None]]:
    spike = _random_walk(rng, DAYS, dirt=0)
    spike[DAYS[40]] = 0.01
    return {
        **{symbol: _random_walk(rng, DAYS) for symbol in ZONES},
        "WEEKENDS": _random_walk(rng, CALENDAR_DAYS),
        "DELISTED": _random_walk(rng, DAYS[:150]),
        "SPIKE": spike,
        "FLAT": dict.fromkeys(DAYS, 0.1),
        "FROZEN": _random_walk(rng, DAYS[:120]) | dict.fromkeys(DAYS[120:], 33.3),
        "BLANK": dict.fromkeys(DAYS[100:170]),
        "LONE": {DAYS[-1]: 5.0},
        "PAIR": {DAYS[200]: 5.0, DAYS[260]: 6.0},
        "ANCIENT": _random_walk(rng, DAYS[:5]),
    }


def _peers(rng: Random) -> dict[str, dict[date, float | None]]:
    peers = {
        symbol: _random_walk(rng, DAYS[:-3], 0.01)
        for symbol in (*PEERS[:-1], *COMMODITIES[:-1])
    }
    return peers | {
        "^IDX5": _random_walk(rng, DAYS[220:]),
        "^IDX6": dict.fromkeys(DAYS, 7.7),
        "ACME": _random_walk(rng, DAYS[:30]),
    }


def _generate_downloads(
    rng: Random, closes_by_symbol: dict[str, dict[date, float | None]]
) -> Iterator[dict]:
    for symbol, closes in closes_by_symbol.items():
        for day, close in closes.items():
            bar = make_download(
                symbol,
                day,
                close,
                fetch_id=5_000_000_000,
                tz=ZONES.get(symbol, NEW_YORK),
                open=rng.choice(
                    (close, close, round(rng.uniform(20, 200), 2), math.nan)
                ),
                high=rng.choice((close, round(rng.uniform(100, 300), 2), None)),
                volume=rng.choice((None, 0, -7, 2**33, rng.randrange(10**6))),
                dividends=0.25 if rng.random() < 0.02 else 0.0,
            )
            yield bar
            shifted_fetched_at = bar["fetched_at"] + timedelta(
                days=rng.randrange(-400, 400)
            )
            superseded_bar = bar | {
                "close": 999.0,
                "high": 9999.0,
                "fetched_at": shifted_fetched_at,
            }
            draw = rng.random()
            if draw < 0.1:
                yield superseded_bar | {
                    "fetch_id": -3,
                    "ts": bar["ts"] + timedelta(hours=15),
                }
            elif draw < 0.2:
                yield superseded_bar | {"fetch_id": 5_000_000_001}
                yield bar | {
                    "fetch_id": 5_000_000_001,
                    "ts": bar["ts"] + timedelta(hours=22),
                }


def _releases(rng: Random, series_ids: Sequence[str]) -> Iterator[dict]:
    for series_id in series_ids:
        start_date = (
            "2021-06-01"
            if series_id in ("PRICEIDX", "JOBLESS", "POLICYRATE")
            else "2022-10-01"
        )
        for index, period in enumerate(
            pd.date_range(start_date, "2023-09-01", freq="MS")
        ):
            delays = {
                (rng.choice((33, 34, 35, 64, 65, 130)), rng.choice((0, 8.5, 23.5)))
                for _ in range(3)
            }
            for days, hours in sorted(delays):
                is_valid = series_id != "VOID" and rng.random() > 0.15
                value = round(50 - index + rng.uniform(-2, 2), 1) if index != 7 else 0.0
                yield {
                    "series_id": series_id,
                    "realtime_start": period.to_pydatetime()
                    + timedelta(days=days, hours=hours),
                    "date": period.date(),
                    "value": value if is_valid else rng.choice(INVALID_VALUES),
                }


def _generate_events(rng: Random, symbols: Sequence[str]) -> Iterator[dict]:
    event_ids = count()
    for symbol in symbols:
        for kind in ("earnings", "cash", "dividend", "meeting", "Earnings"):
            days = [date(2022, 3, 1) + timedelta(rng.randrange(700)) for _ in range(10)]
            for day in (*days, *days[:3], None):
                notice_days = rng.choice((None, -5, 0, 10, 40, 200))
                amount = round(rng.uniform(-1, 2), 2)
                yield {
                    "event_id": next(event_ids),
                    "symbol": symbol,
                    "date": day,
                    "kind": kind,
                    "amount": (
                        amount if rng.random() > 0.15 else rng.choice(INVALID_VALUES)
                    ),
                    "announced_on": (
                        None
                        if None in (day, notice_days)
                        else day - timedelta(notice_days)
                    ),
                }


def _forecasts(rng: Random, symbols: Sequence[str]) -> Iterator[dict]:
    def sample_return(mean: float) -> float | None:
        if rng.random() < 0.1:
            return rng.choice((*INVALID_VALUES, 0.0))
        return round(rng.gauss(mean, 0.02), 3)

    for symbol in symbols:
        for run_id, trained_to in enumerate((date(2022, 8, 20), DAYS[195], DAYS[260])):
            for horizon in range(-1, 90):
                yield {
                    "run_id": run_id,
                    "symbol": symbol,
                    "trained_to": trained_to,
                    "date": trained_to + timedelta(horizon),
                    "returns": sample_return(0),
                    "returns_lower": sample_return(-0.02),
                    "returns_upper": sample_return(0.02),
                }


def _holidays(rng: Random) -> Iterator[dict]:
    for country, days in {
        "US": DAYS[20:-20],
        "JP": CALENDAR_DAYS[50:150],
        "us": DAYS[30:-30],
    }.items():
        for day in rng.sample(days, 12):
            for name in rng.sample(
                ("Founders' Day", "Harvest Day", None), rng.randint(1, 2)
            ):
                yield {"country": country, "date": day, "name": name}


def _generate_instruments(symbols: Sequence[str]) -> Iterator[dict]:
    for index, symbol in enumerate((*symbols[1:], "UNTRADED")):
        yield {
            "symbol": symbol,
            "country": ("US", "JP", None, "us", "ZZ")[index % 5],
            "industry_id": (1, 1, 2, 1, None, 2, 1)[index % 7],
            "series_id": ("NORTH", "north", "NORTH", None, "VOID", "ABSENT")[index % 6],
        }


def _generate_models(symbols: Sequence[str]) -> Iterator[dict]:
    variants = (
        (
            0.01,
            [("close", 0.002), ("open", -0.001), ("close", 0.003), ("volume", 1e-9)],
        ),
        (0.02, []),
        (0.03, None),
        (None, [("close", 1.0)]),
        (0.04, [("Close", 1.0)]),
        (0.05, [("close", 1.0), ("low", None)]),
        (0.06, [("high", 1.0), ("high", -1.0)]),
        (0.07, [("close", math.nan)]),
        (0.08, [(None, 1.0)]),
        (math.inf, []),
        (0.09, [("dividends", 2.0), None]),
    )
    saved_at = datetime(2023, 1, 1, tzinfo=UTC)
    for index, (symbol, (intercept, terms)) in enumerate(zip(symbols, variants)):
        model = {"symbol": symbol, "saved_at": saved_at}
        yield model | {"model_id": 100 + index, "intercept": intercept, "terms": terms}
        yield model | {"model_id": index, "intercept": 9.0, "terms": []}


def _generate_price_files() -> Iterator[dict]:
    # These file bodies are synthetic, and most are deliberately malformed.
    header = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"
    bodies = (
        f"{header}\n2024-01-04 00:00:00-05:00,1,2,0.5,1.5,100,0,0\n{header}\n"
        "2024-01-05 00:00:00-05:00,1,2,0.5,1.5,100,0,0\n\n"
        "2024-01-05 23:00:00-05:00,n/a,NaN,Infinity,1e999,1.5,0x1F,1d\n"
        "2024-02-30 00:00:00-05:00,1,2,0.5,1.5,100,0,0\n2024-01-08 00:00:00-05:00,1,2",
        "\r\n\n CLOSE ,Extra,date,VOLUME\r\n -2.5e1 ,x, 2024-01-04 00:00:00+09:00 ,+8589934592\r\n"
        ".5,,2024-01-09 00:00:00+09:00,99999999999999999999\r\n7,,2024-01-10,1\r\n"
        "7,,2024-01-11 25:00:00+09:00,1\r\n",
        "Date,Close,close\n2024-01-04 00:00:00-05:00,1,2",
        "Date,Open\n2024-01-04 00:00:00-05:00,1",
        "Too many requests",
        header,
        "",
        None,
    )
    saved_at = datetime(2024, 3, 1, tzinfo=UTC)
    for file_id, body in enumerate(bodies):
        yield {"file_id": file_id, "symbol": "ACME", "saved_at": saved_at, "body": body}
