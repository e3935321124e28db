-- uses: bars
SELECT symbol, date, close - lag(close) OVER w AS first_diff,
    first_diff - (lag(close) OVER w - lag(close, 2) OVER w) AS second_diff,
    close - lag(close, 5) OVER w AS weekly_diff
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
