"""Point-in-time analytics for financial time series on Spark."""

from marketframe.panel import STOCKS, Panel

__all__ = ["STOCKS", "Panel"]
