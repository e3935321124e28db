-- uses: bars, company_events
WITH reported AS (
    SELECT b.symbol, b.date, close, list(amount ORDER BY e.date DESC) AS amounts
    FROM bars b LEFT JOIN company_events e
        ON e.symbol = b.symbol AND e.date <= b.date AND kind = 'earnings' AND amount IS NOT NULL
    GROUP BY b.symbol, b.date, close),
ratios AS (
    SELECT symbol, date,
        round(amounts[1] + amounts[2] + amounts[3] + amounts[4], 6) AS trailing_eps,
        CASE WHEN close > 0 AND trailing_eps > 0 THEN close / trailing_eps END AS pe
    FROM reported)
SELECT *, median(pe) OVER (PARTITION BY date) AS market_pe, pe / market_pe AS relative_pe
FROM ratios
