"""Univariate time series forecasting, backtesting and forecast evaluation."""
