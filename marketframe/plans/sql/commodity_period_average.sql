-- uses: company_events, peer_returns
WITH periods AS (
    SELECT symbol, date AS period_end,
        unnest(['COM1=F', 'COM2=F', 'COM3=F', 'COM4=F', 'COM5=F']) AS commodity,
        lag(date) OVER (PARTITION BY symbol ORDER BY date) + 1 AS period_start
    FROM company_events WHERE kind = 'earnings')
SELECT p.*, count(close) AS n, avg(close) AS mean_close
FROM periods p
LEFT JOIN peer_returns c ON c.symbol = commodity AND c.date BETWEEN period_start AND period_end
WHERE period_start IS NOT NULL
GROUP BY ALL
