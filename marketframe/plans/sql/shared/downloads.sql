SELECT * REPLACE (
        if(isfinite(open), open, NULL) AS open,
        if(isfinite(high), high, NULL) AS high,
        if(isfinite(low), low, NULL) AS low,
        if(isfinite(close), close, NULL) AS close,
        if(isfinite(dividends), dividends, NULL) AS dividends,
        if(isfinite(stock_splits), stock_splits, NULL) AS stock_splits),
    timezone(tz, ts)::DATE AS date
FROM (SELECT 'price_bars' AS source, * FROM price_bars
      UNION ALL SELECT 'peer_bars', * FROM peer_bars)
