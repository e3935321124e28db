-- uses: bars
SELECT symbol, grain, date_trunc(grain, date)::DATE AS period_start, count(*) AS bars,
    first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
    try_cast(sum(volume) AS BIGINT) AS volume, sum(dividends) AS dividends
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM bars)
GROUP BY symbol, grain, period_start
