-- uses: bars
SELECT *,
    close / nullif(lag(close) OVER w, 0) - 1 AS r,
    lead(close) OVER w / nullif(close, 0) - 1 AS next_r,
    CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS log_r,
    CASE WHEN row_number() OVER w <= floor(count(*) OVER s * 0.7::DOUBLE) THEN 'train'
         WHEN row_number() OVER w <= floor(count(*) OVER s * 0.7::DOUBLE)
                                   + floor(count(*) OVER s * 0.15::DOUBLE) THEN 'val'
         ELSE 'test' END AS split
FROM bars
WINDOW s AS (PARTITION BY symbol), w AS (PARTITION BY symbol ORDER BY date)
