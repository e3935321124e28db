-- uses: winning_downloads
SELECT symbol, date, close,
    close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS r
FROM winning_downloads WHERE source = 'peer_bars'
