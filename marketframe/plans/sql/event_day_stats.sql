-- uses: stock_returns, company_events
WITH reports AS (
    SELECT symbol, date, industry_id
    FROM company_events LEFT JOIN instruments USING (symbol) WHERE kind = 'earnings'),
days AS (
    SELECT s.symbol, r,
        CASE WHEN EXISTS (FROM reports e WHERE e.date = s.date AND e.symbol = s.symbol) THEN 'own'
             WHEN EXISTS (FROM reports e WHERE e.date = s.date AND e.symbol <> s.symbol
                                           AND e.industry_id = i.industry_id) THEN 'competitor'
             ELSE 'other' END AS day_kind
    FROM stock_returns s LEFT JOIN instruments i USING (symbol) WHERE r IS NOT NULL)
SELECT symbol, day_kind, count(*) AS n, avg(r) AS mean, avg(abs(r)) AS mean_abs,
    stddev_samp(r) AS std
FROM days GROUP BY symbol, day_kind
