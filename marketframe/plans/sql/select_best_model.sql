-- uses: save_return_splits
WITH train AS (
    SELECT symbol, returns, date - DATE '2017-01-01' AS day, isodow(date) AS weekday,
        row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= count(*) OVER s // 5 AS held
    FROM save_return_splits WHERE split = 'train' AND returns IS NOT NULL
    WINDOW s AS (PARTITION BY symbol) QUALIFY count(*) OVER s >= 30),
predictions AS (
    SELECT symbol, returns, unnest([1, 2, 3]) AS place,
        unnest([
            avg(seen) OVER s,
            regr_intercept(seen, day) OVER s + regr_slope(seen, day) OVER s * day,
            coalesce(avg(seen) OVER (PARTITION BY symbol, weekday), avg(seen) OVER s)]) AS p
    FROM (SELECT *, if(held, NULL, returns) AS seen FROM train)
    WINDOW s AS (PARTITION BY symbol) QUALIFY held)
SELECT symbol, ['mean', 'trend', 'weekday'][place] AS model, count(*) AS n,
    avg(coalesce(2 * abs(p - returns) / nullif(abs(p) + abs(returns), 0), 0)) AS smape,
    avg(abs(p - returns)) AS mae, sqrt(avg((p - returns) ** 2)) AS rmse,
    row_number() OVER (PARTITION BY symbol ORDER BY round(smape, 9), place) = 1 AS is_best
FROM predictions GROUP BY symbol, place
