-- uses: bars, figures, known_columns
SELECT symbol, k.date, value_home30 - value_home15 AS mortgage_spread,
    value_policyrate - value_inflexp AS real_rate,
    value_priceidx / nullif((
        SELECT arg_max(f.value, f.realtime_start) FROM figures f
        WHERE f.series_id = 'PRICEIDX' AND f.published <= k.date
            AND f.date = k.date_priceidx - INTERVAL 12 MONTH), 0) - 1 AS inflation
FROM bars JOIN known_columns k USING (date)
