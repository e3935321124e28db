-- uses: bars
SELECT symbol, date, lag(open) OVER w AS open, lag(high) OVER w AS high, lag(low) OVER w AS low,
    lag(close) OVER w AS close, lag(volume) OVER w AS volume, lag(dividends) OVER w AS dividends,
    lag(stock_splits) OVER w AS stock_splits,
    bars.close / nullif(lag(bars.close) OVER w, 0) - 1 AS returns,
    CASE WHEN row_number() OVER w <= floor(count(*) OVER s * 0.7::DOUBLE) THEN 'train'
         WHEN row_number() OVER w <= floor(count(*) OVER s * 0.7::DOUBLE)
                                   + floor(count(*) OVER s * 0.15::DOUBLE) THEN 'val'
         ELSE 'test' END AS split
FROM bars WHERE date >= DATE '2017-01-01'
WINDOW s AS (PARTITION BY symbol), w AS (PARTITION BY symbol ORDER BY date)
