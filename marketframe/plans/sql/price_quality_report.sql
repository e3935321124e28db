-- uses: bars
WITH raw AS (
    SELECT symbol, count(*) AS raw_rows, count(DISTINCT (fetch_id, ts)) AS versions
    FROM price_bars GROUP BY symbol)
SELECT symbol, raw_rows, raw_rows - versions AS repeated_rows, versions - count(*) AS replaced_rows,
    count(*) AS bars,
    count(*) FILTER (open + high + low + close + volume + dividends + stock_splits IS NULL)
        AS missing_values,
    count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS nonpositive_prices,
    count(*) FILTER (high < low OR open > high OR close > high OR open < low OR close < low)
        AS broken_ranges,
    count(*) FILTER (volume < 0) AS negative_volumes
FROM bars JOIN raw USING (symbol)
GROUP BY symbol, raw_rows, versions
