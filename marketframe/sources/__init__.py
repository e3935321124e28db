"""Readers that load raw input files into clean DataFrames with unique keys."""
