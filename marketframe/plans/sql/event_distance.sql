-- uses: bars, company_events
SELECT b.symbol, b.date,
    min((b.date - e.date)::INTEGER) FILTER (kind = 'earnings' AND e.date <= b.date)
        AS days_since_earnings,
    min((e.date - b.date)::INTEGER)
        FILTER (kind = 'earnings' AND e.date > b.date AND announced_on <= b.date)
        AS days_until_earnings,
    min((b.date - e.date)::INTEGER) FILTER (kind = 'dividend' AND e.date <= b.date)
        AS days_since_dividend,
    min((e.date - b.date)::INTEGER)
        FILTER (kind = 'dividend' AND e.date > b.date AND announced_on <= b.date)
        AS days_until_dividend
FROM bars b LEFT JOIN company_events e USING (symbol)
GROUP BY b.symbol, b.date
