-- uses: bars, trading_dates, figures, known_figures
WITH hindsight AS (
    SELECT d.date, f.series_id, f.published, f.value
    FROM trading_dates d JOIN figures f ON f.date <= d.date
    QUALIFY row_number() OVER (
        PARTITION BY d.date, f.series_id ORDER BY f.date DESC, f.realtime_start DESC) = 1),
audited AS (
    SELECT symbol, date, unnest((SELECT list(DISTINCT series_id) FROM macro_releases)) AS series_id
    FROM bars)
SELECT symbol, series_id, count(*) AS bars, count(*) FILTER (h.published > date) AS leaked_bars,
    count(*) FILTER (h.value <> k.value) AS differing_bars,
    avg(abs(h.value - k.value)) AS mean_abs_gap
FROM audited
LEFT JOIN known_figures k USING (date, series_id)
LEFT JOIN hindsight h USING (date, series_id)
GROUP BY symbol, series_id
