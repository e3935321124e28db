-- uses: bars, company_events
SELECT b.symbol, b.date,
    arg_max(amount, e.date) FILTER (kind = 'earnings') AS earnings,
    max(e.date) FILTER (kind = 'earnings') AS earnings_date,
    arg_max(amount, e.date) FILTER (kind = 'cash') AS cash,
    max(e.date) FILTER (kind = 'cash') AS cash_date,
    arg_max(amount, e.date) FILTER (kind = 'dividend') AS dividend,
    max(e.date) FILTER (kind = 'dividend') AS dividend_date
FROM bars b
LEFT JOIN company_events e ON e.symbol = b.symbol AND e.date <= b.date AND e.amount IS NOT NULL
GROUP BY b.symbol, b.date
