-- uses: bars
SELECT symbol, date,
    if(count(close) OVER w = 20, avg(close) OVER w, NULL) AS rolling_mean,
    if(count(close) OVER w = 20, stddev_samp(close) OVER w, NULL) AS rolling_std,
    if(count(close) OVER w = 20, min(close) OVER w, NULL) AS rolling_min,
    if(count(close) OVER w = 20, max(close) OVER w, NULL) AS rolling_max
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
