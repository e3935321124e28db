-- uses: downloads
SELECT source, symbol, date, open, high, low, close, volume, dividends, stock_splits, fetch_id
FROM downloads
QUALIFY row_number() OVER (PARTITION BY source, symbol, date ORDER BY fetch_id DESC, ts DESC) = 1
