-- uses: stock_returns
WITH ahead AS (
    SELECT symbol, max(date) + unnest(range(1, 143))::INTEGER AS date
    FROM stock_returns GROUP BY symbol),
days AS (
    SELECT symbol, date, r, NULL AS step FROM stock_returns WHERE r IS NOT NULL
    UNION ALL
    SELECT symbol, date, NULL, row_number() OVER (PARTITION BY symbol ORDER BY date)::INTEGER
    FROM ahead WHERE isodow(date) <= 5),
typed AS (
    SELECT *, date - DATE '2017-01-01' AS day,
        if(date IN (SELECT date FROM holidays WHERE country = 'US'), 0, isodow(date)) AS type
    FROM days),
centred AS (
    SELECT *, day - coalesce(regr_avgx(r, day) OVER t, regr_avgx(r, day) OVER s) AS x,
        coalesce(avg(r) OVER t, avg(r) OVER s) AS level
    FROM typed WINDOW s AS (PARTITION BY symbol), t AS (PARTITION BY symbol, type)),
fitted AS (
    SELECT *, level + x * regr_slope(r - level, x) OVER (PARTITION BY symbol) AS returns
    FROM centred),
spreads AS (
    SELECT symbol, sqrt(sum((r - returns) ** 2) / (count(*) - count(DISTINCT type) - 1)) AS spread
    FROM fitted WHERE r IS NOT NULL GROUP BY symbol HAVING count(*) >= 30)
SELECT symbol, date, step, returns, returns - 1.96 * spread AS returns_lower,
    returns + 1.96 * spread AS returns_upper
FROM fitted JOIN spreads USING (symbol) WHERE step <= 100
