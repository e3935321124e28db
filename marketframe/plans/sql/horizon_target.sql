-- uses: bars
WITH smoothing AS (
    SELECT *, if(count(close) OVER w = 5, avg(close) OVER w, NULL) AS smoothed
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 4 PRECEDING))
SELECT symbol, date,
    lead(close, 1) OVER w / nullif(close, 0) - 1 AS target_1,
    lead(close, 5) OVER w / nullif(close, 0) - 1 AS target_5,
    lead(close, 21) OVER w / nullif(close, 0) - 1 AS target_21,
    lead(smoothed, 21) OVER w / nullif(smoothed, 0) - 1 AS smoothed_target_21,
    lead(date, 21) OVER w AS date_21
FROM smoothing WINDOW w AS (PARTITION BY symbol ORDER BY date)
