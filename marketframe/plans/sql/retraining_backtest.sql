-- uses: save_return_splits
WITH usable AS (
    SELECT symbol, date, split, returns AS y,
        lag(returns) OVER (PARTITION BY symbol ORDER BY date) AS x
    FROM save_return_splits QUALIFY x IS NOT NULL AND y IS NOT NULL),
fits AS (
    SELECT *, regr_intercept(y, x) OVER w AS intercept, regr_slope(y, x) OVER w AS slope,
        count(*) OVER w >= 30 AND min(x) OVER w < max(x) OVER w AS is_valid
    FROM (SELECT *, unnest(['all', 'recent']) AS history FROM usable)
    WINDOW w AS (PARTITION BY symbol, history ORDER BY date
                 ROWS BETWEEN if(history = 'recent', 250, 10000000) PRECEDING AND 1 PRECEDING)),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, history ORDER BY date) - 1 AS step
    FROM fits WHERE split <> 'train')
SELECT s.symbol, refit_every, s.history, count(*) AS n,
    sqrt(avg((f.intercept + f.slope * s.x - s.y) ** 2)) AS rmse
FROM (SELECT *, unnest([1, 21, 100]) AS refit_every FROM steps) s
JOIN steps f ON f.symbol = s.symbol AND f.history = s.history
    AND f.step = s.step // refit_every * refit_every
WHERE f.is_valid
GROUP BY ALL
