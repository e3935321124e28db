-- uses: stock_returns
WITH listed AS (
    SELECT symbol, date, r, industry_id,
        max(date) OVER () - max(date) OVER (PARTITION BY symbol) <= 30 AS survives
    FROM stock_returns LEFT JOIN instruments USING (symbol))
SELECT s.symbol, s.date, s.r AS returns, count(o.r) AS competitors, avg(o.r) AS competitor_return,
    avg(o.r) FILTER (o.survives) AS survivor_return
FROM listed s
LEFT JOIN listed o ON o.industry_id = s.industry_id AND o.date = s.date AND o.symbol <> s.symbol
GROUP BY s.symbol, s.date, s.r
