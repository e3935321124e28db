-- uses: stock_returns
WITH measures AS (
    SELECT symbol, unnest(['close', 'simple', 'log']) AS measure, unnest([close, r, log_r]) AS x
    FROM stock_returns),
deviations AS (SELECT *, x - avg(x) OVER (PARTITION BY symbol, measure) AS d FROM measures)
SELECT symbol, measure, count(x) AS n, avg(x) AS mean, var_samp(x) AS variance,
    CASE WHEN min(x) < max(x) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness,
    CASE WHEN min(x) < max(x) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS kurtosis,
    n / 6 * (skewness ** 2 + kurtosis ** 2 / 4) AS jarque_bera
FROM deviations GROUP BY symbol, measure
