-- uses: stock_returns
WITH pairs AS (
    SELECT *, lag(r) OVER (PARTITION BY symbol ORDER BY date) AS previous,
        if(r IS NULL, NULL, previous) AS x
    FROM stock_returns)
SELECT symbol, date, split, r AS actual, avg(r) OVER w AS mean_prediction,
    CASE WHEN min(x) OVER w < max(x) OVER w
         THEN regr_intercept(r, x) OVER w + regr_slope(r, x) OVER w * previous END AS ar_prediction
FROM pairs
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY split <> 'train'
