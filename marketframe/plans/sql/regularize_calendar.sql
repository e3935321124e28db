-- uses: bars
WITH grid AS (
    SELECT symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM bars GROUP BY symbol)
SELECT g.symbol, g.date, c.close, c.date AS close_date, own.volume, own.symbol IS NULL AS is_added
FROM grid g
LEFT JOIN bars own ON own.symbol = g.symbol AND own.date = g.date
ASOF LEFT JOIN (FROM bars WHERE close IS NOT NULL) c ON c.symbol = g.symbol AND g.date >= c.date
WHERE isodow(g.date) <= 5
