-- uses: downloads, stock_returns
WITH earlier AS (
    SELECT symbol, date, close, NULL::DOUBLE AS returns FROM downloads
    WHERE source = 'price_bars' AND fetched_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetch_id DESC, ts DESC) = 1)
SELECT 1 AS version, *, false AS is_current FROM earlier
UNION ALL SELECT 2, symbol, date, close, r, false FROM stock_returns
UNION ALL SELECT 3, *, true FROM earlier
