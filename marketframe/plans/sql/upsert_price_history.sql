-- uses: downloads, stream_price_upsert
WITH earlier AS (
    SELECT * FROM downloads
    WHERE source = 'price_bars' AND fetched_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetch_id DESC, ts DESC) = 1)
SELECT b.*,
    CASE WHEN e.symbol IS NULL THEN 'inserted'
         WHEN (b.open, b.high, b.low, b.close, b.volume, b.dividends, b.stock_splits)
              IS DISTINCT FROM
              (e.open, e.high, e.low, e.close, e.volume, e.dividends, e.stock_splits) THEN 'updated'
         ELSE 'unchanged' END AS outcome
FROM stream_price_upsert b LEFT JOIN earlier e ON e.symbol = b.symbol AND e.date = b.date
