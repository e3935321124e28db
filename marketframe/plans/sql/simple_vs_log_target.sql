-- uses: save_return_splits
WITH usable AS MATERIALIZED (
    SELECT symbol, split, returns AS y, lag(returns) OVER (PARTITION BY symbol ORDER BY date) AS x
    FROM save_return_splits QUALIFY x > -1 AND y > -1),
fits AS (
    SELECT symbol, regr_intercept(y, x) AS a, regr_slope(y, x) AS b,
        regr_intercept(ln(1 + y), ln(1 + x)) AS log_a, regr_slope(ln(1 + y), ln(1 + x)) AS log_b
    FROM usable WHERE split = 'train' GROUP BY symbol HAVING count(*) >= 30 AND min(x) < max(x)),
errors AS (
    SELECT symbol, unnest(['simple', 'log']) AS target_kind,
        unnest([a + b * x, exp(log_a + log_b * ln(1 + x)) - 1]) - y AS error
    FROM usable JOIN fits USING (symbol) WHERE split = 'val')
SELECT symbol, target_kind, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
FROM errors GROUP BY symbol, target_kind
