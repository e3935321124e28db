-- uses: stock_returns
SELECT symbol, date,
    coalesce(s.close, avg(s.close) OVER w) AS close,
    s.close IS NULL AND count(s.close) OVER w > 0 AS close_imputed,
    coalesce(r, avg(r) OVER w) AS returns,
    r IS NULL AND count(r) OVER w > 0 AS returns_imputed
FROM stock_returns s
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
