-- uses: stock_returns, calendar_features
WITH binned AS (
    SELECT symbol, season, min(r) OVER s AS lo, max(r) OVER s AS hi,
        if(hi = lo, 1, least(floor((r - lo) / (hi - lo) * 20) + 1, 20))::INTEGER AS bin
    FROM stock_returns JOIN calendar_features USING (symbol, date)
    WHERE r IS NOT NULL WINDOW s AS (PARTITION BY symbol))
SELECT symbol, season, bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_low,
    lo + bin * (hi - lo) / 20 AS bin_high, count(*) AS n
FROM binned GROUP BY ALL
