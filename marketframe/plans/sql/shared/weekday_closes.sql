-- uses: bars
WITH closes AS (SELECT symbol, date, close FROM bars WHERE close IS NOT NULL),
grid AS (
    SELECT symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM closes GROUP BY symbol)
SELECT symbol, date, close FROM grid ASOF JOIN closes USING (symbol, date) WHERE isodow(date) <= 5
