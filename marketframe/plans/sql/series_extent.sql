-- uses: winning_downloads
SELECT source, symbol, count(*) AS bars, min(date)::VARCHAR AS first_date,
    max(date)::VARCHAR AS last_date, max(gap)::INTEGER AS longest_gap
FROM (SELECT *, date - lag(date) OVER (PARTITION BY source, symbol ORDER BY date) AS gap
      FROM winning_downloads)
GROUP BY source, symbol
