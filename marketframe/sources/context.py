"""Read the macroeconomic and peer market data shared by all stocks."""

from datetime import date

from pyspark.sql import SparkSession

from marketframe.operators.datasets import MarketContext
from marketframe.sources.prices import read_peer_bars
from marketframe.sources.tables import read_table


def read_market_context(
    spark: SparkSession, data_dir: str, *, start: date | None = None
) -> MarketContext:
    """Read peer bars from ``start`` onward, and all releases since older ones may still apply."""
    releases = read_table(spark, data_dir, "macro_releases")
    return MarketContext(releases, read_peer_bars(spark, data_dir, start=start))
