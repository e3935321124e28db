-- uses: trading_dates, figures
SELECT d.date, f.series_id, f.date AS period, f.value
FROM trading_dates d JOIN figures f ON f.published <= d.date
QUALIFY row_number() OVER (
    PARTITION BY d.date, f.series_id ORDER BY f.realtime_start DESC, f.date DESC) = 1
