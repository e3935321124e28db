-- uses: bars
SELECT * REPLACE (
    last_value(open IGNORE NULLS) OVER w AS open,
    last_value(high IGNORE NULLS) OVER w AS high,
    last_value(low IGNORE NULLS) OVER w AS low,
    last_value(close IGNORE NULLS) OVER w AS close)
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
