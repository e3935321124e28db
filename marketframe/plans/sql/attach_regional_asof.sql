-- uses: bars, releases
SELECT b.symbol, b.date, i.series_id, r.published, r.date AS period_date, r.value,
    (b.date - r.published)::INTEGER AS age_days
FROM bars b
LEFT JOIN instruments i USING (symbol)
LEFT JOIN (FROM releases WHERE source = 'regional_releases' AND value IS NOT NULL) r
    ON r.series_id = i.series_id AND r.published <= b.date
QUALIFY row_number() OVER (
    PARTITION BY b.symbol, b.date ORDER BY r.realtime_start DESC, r.date DESC) = 1
