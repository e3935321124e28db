"""Incremental table updates from streams of downloads, releases and forecasts."""
