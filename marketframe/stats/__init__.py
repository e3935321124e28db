"""Data profiling, correlations and time-series diagnostics."""
