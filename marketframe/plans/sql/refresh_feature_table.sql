-- uses: downloads, figures, known_figures, point_in_time_dataset
WITH earlier_bars AS (
    SELECT symbol, date, close FROM downloads
    WHERE source = 'price_bars' AND fetched_at < TIMESTAMPTZ '2023-10-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetch_id DESC, ts DESC) = 1),
earlier AS (
    SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY date) / nullif(close, 0) - 1 AS returns
    FROM earlier_bars),
earlier_figures AS (
    SELECT d.date, f.series_id, f.date AS period, f.value
    FROM trading_dates d JOIN figures f ON f.published <= d.date
    WHERE f.published < DATE '2023-09-01'
    QUALIFY row_number() OVER (
        PARTITION BY d.date, f.series_id ORDER BY f.realtime_start DESC, f.date DESC) = 1),
changed_days AS (
    SELECT date FROM (FROM known_figures EXCEPT FROM earlier_figures)
    WHERE series_id IN ('INFLEXP', 'PRICEIDX', 'JOBLESS', 'NOMOUTPUT', 'REALOUTPUT',
                        'POLICYRATE', 'REALRATE', 'HOME30', 'HOME15', 'INCOME'))
SELECT p.* EXCLUDE (split),
    CASE WHEN e.symbol IS NULL THEN 'inserted'
         WHEN (p.close, p.returns) IS DISTINCT FROM (e.close, e.returns)
              OR p.date IN (FROM changed_days) THEN 'updated'
         ELSE 'unchanged' END AS outcome
FROM point_in_time_dataset p LEFT JOIN earlier e ON e.symbol = p.symbol AND e.date = p.date
