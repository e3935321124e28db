"""Storage for the training, validation and test split tables."""

from datetime import date

from pyspark.sql import DataFrame

from marketframe.operators.datasets import build_return_splits
from marketframe.sources.prices import read_bars
from marketframe.sources.tables import input_fingerprint
from marketframe.storage.database import Database

_TABLE_PREFIX = "returns"
_BASE_DESCRIPTION = (
    "Target: returns, the day's close-to-close return. "
    "Features: the previous day's prices, volume, dividends and splits."
)
_DESCRIPTIONS = {
    "train": f"{_BASE_DESCRIPTION} The earliest rows of each stock, for fitting models.",
    "val": f"{_BASE_DESCRIPTION} The rows that follow training, for choosing between models.",
    "test": f"{_BASE_DESCRIPTION} The latest rows of each stock, for one final evaluation.",
}


def split_table_name(split: str) -> str:
    """Return the table name for a split."""
    return f"{_TABLE_PREFIX}_{split}"


def save_splits(
    database: Database, splits_df: DataFrame, *, note: str = "", tag: str | None = None
) -> DataFrame:
    """Overwrite the split tables with the output of ``build_return_splits`` and read them back."""
    descriptions = {
        split: f"{text} {note}".strip() for split, text in _DESCRIPTIONS.items()
    }
    return database.save_parts(_TABLE_PREFIX, splits_df, "split", descriptions, tag=tag)


def get_or_create_splits(database: Database, data_dir: str, start: date) -> DataFrame:
    """Return the saved splits, rebuilding them first unless the input fingerprint matches."""
    splits_df = build_return_splits(read_bars(database.spark, data_dir, start=start))
    tag = input_fingerprint(database.spark, data_dir, ["price_bars"], start)
    return save_splits(database, splits_df, tag=tag)


def splits_version(database: Database) -> int:
    """Return the current version number of the split tables, for use with ``Database.restore``."""
    return database.versioned(_TABLE_PREFIX).current_version()
