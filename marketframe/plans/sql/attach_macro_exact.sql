-- uses: join_releases
SELECT symbol, date,
    last_value(COLUMNS('^(date|value)_.*') IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date)
        AS "\0"
FROM join_releases
