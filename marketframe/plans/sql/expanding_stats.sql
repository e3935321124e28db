-- uses: bars
SELECT symbol, date, count(close) OVER w AS n, avg(close) OVER w AS running_mean,
    stddev_samp(close) OVER w AS running_std, close / nullif(running_mean, 0) AS close_to_mean
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
