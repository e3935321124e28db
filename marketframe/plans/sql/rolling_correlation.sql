-- uses: stock_returns, peer_returns
WITH pairs AS (
    SELECT s.symbol, s.date, if(m.r IS NULL, NULL, s.r) AS x, if(s.r IS NULL, NULL, m.r) AS y
    FROM stock_returns s LEFT JOIN peer_returns m ON m.symbol = '^IDX1' AND m.date = s.date)
SELECT symbol, date, count(x) OVER w AS n,
    CASE WHEN n >= 30 AND min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w
         THEN corr(x, y) OVER w END AS correlation
FROM pairs WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING)
