"""Utilities for quoting, sanitizing and validating column names."""

import re
from collections import Counter
from collections.abc import Iterable

# Price feeds suffix FX tickers with "=X" and futures tickers with "=F".
_ASSET_CLASS_SUFFIX = re.compile(r"=[XF]$")


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so it can contain spaces, dots and other punctuation."""
    return "`" + name.replace("`", "``") + "`"


def sanitized(name: str) -> str:
    """Normalize ``name`` to lowercase letters, digits and single underscores."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def ticker_column_name(column: str, ticker: str) -> str:
    """Return a ticker's column name in a wide table, e.g. ``close_fx1`` for close and FX1=X."""
    return sanitized(f"{column}_{_ASSET_CLASS_SUFFIX.sub('', ticker)}")


def require_unique_names(names: Iterable[str]) -> list[str]:
    """Return the names as a list, raising on duplicates. Like Spark, the check ignores case."""
    names = list(names)
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"column names collide: {', '.join(duplicates)}")
    return names
