-- uses: seasonal_decompose
WITH series AS (
    SELECT symbol, component, row_number() OVER (PARTITION BY symbol, component ORDER BY date) AS t,
        x - avg(x) OVER s AS d, count(*) OVER s AS n,
        CASE WHEN max(x) OVER s - min(x) OVER s >= 1e-8 THEN var_pop(x) OVER s * n END AS squares
    FROM seasonal_decompose UNPIVOT (x FOR component IN (trend, seasonal, residual))
    WINDOW s AS (PARTITION BY symbol, component))
SELECT a.symbol, a.component, a.lag, a.n, sum(a.d * b.d) / any_value(a.squares) AS acf
FROM (SELECT *, unnest(range(1, 11))::INTEGER AS lag FROM series) a
JOIN series b ON b.symbol = a.symbol AND b.component = a.component AND b.t = a.t - a.lag
GROUP BY a.symbol, a.component, a.lag, a.n
