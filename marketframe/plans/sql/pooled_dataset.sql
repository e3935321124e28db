-- uses: stock_returns, peer_returns, trading_dates, known_columns
WITH splits AS (
    SELECT date,
        CASE WHEN row_number() OVER w <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'train'
             WHEN row_number() OVER w <= floor(count(*) OVER () * 0.7::DOUBLE)
                                       + floor(count(*) OVER () * 0.15::DOUBLE) THEN 'val'
             ELSE 'test' END AS split
    FROM trading_dates WINDOW w AS (ORDER BY date))
SELECT s.symbol, s.date, s.r AS own_return, lag(s.r) OVER w AS previous_return,
    m.r AS market_return, value_jobless AS jobless, value_policyrate AS policyrate,
    s.next_r AS target, splits.split
FROM stock_returns s
JOIN splits USING (date)
JOIN known_columns USING (date)
LEFT JOIN peer_returns m ON m.symbol = '^IDX1' AND m.date = s.date
WINDOW w AS (PARTITION BY s.symbol ORDER BY s.date)
QUALIFY lead(splits.split) OVER w = splits.split
    AND own_return + previous_return + market_return + jobless + policyrate + target IS NOT NULL
