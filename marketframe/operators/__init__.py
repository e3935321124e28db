"""DataFrame transformations that prepare and enrich daily time series."""
