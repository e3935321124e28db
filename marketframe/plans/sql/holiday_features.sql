-- uses: bars
SELECT b.symbol, b.date, coalesce(i.country, 'US') AS country,
    coalesce(bool_or(h.date = b.date), false) AS is_holiday,
    (b.date - max(h.date) FILTER (h.date < b.date))::INTEGER AS days_since_holiday,
    (min(h.date) FILTER (h.date > b.date) - b.date)::INTEGER AS days_until_holiday
FROM bars b
LEFT JOIN instruments i USING (symbol)
LEFT JOIN holidays h ON h.country = coalesce(i.country, 'US')
GROUP BY b.symbol, b.date, i.country
