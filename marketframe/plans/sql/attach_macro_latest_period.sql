-- uses: bars, trading_dates, figures
WITH newest AS (
    SELECT d.date, f.series_id, f.date AS period, f.value
    FROM trading_dates d JOIN figures f ON f.published < d.date
    QUALIFY row_number() OVER (
        PARTITION BY d.date, f.series_id ORDER BY f.date DESC, f.realtime_start DESC) = 1)
SELECT symbol, date,
    max(period) FILTER (series_id = 'INFLEXP') AS date_inflexp,
    max(value) FILTER (series_id = 'INFLEXP') AS value_inflexp,
    max(period) FILTER (series_id = 'PRICEIDX') AS date_priceidx,
    max(value) FILTER (series_id = 'PRICEIDX') AS value_priceidx,
    max(period) FILTER (series_id = 'JOBLESS') AS date_jobless,
    max(value) FILTER (series_id = 'JOBLESS') AS value_jobless,
    max(period) FILTER (series_id = 'NOMOUTPUT') AS date_nomoutput,
    max(value) FILTER (series_id = 'NOMOUTPUT') AS value_nomoutput,
    max(period) FILTER (series_id = 'REALOUTPUT') AS date_realoutput,
    max(value) FILTER (series_id = 'REALOUTPUT') AS value_realoutput,
    max(period) FILTER (series_id = 'POLICYRATE') AS date_policyrate,
    max(value) FILTER (series_id = 'POLICYRATE') AS value_policyrate,
    max(period) FILTER (series_id = 'REALRATE') AS date_realrate,
    max(value) FILTER (series_id = 'REALRATE') AS value_realrate,
    max(period) FILTER (series_id = 'HOME30') AS date_home30,
    max(value) FILTER (series_id = 'HOME30') AS value_home30,
    max(period) FILTER (series_id = 'HOME15') AS date_home15,
    max(value) FILTER (series_id = 'HOME15') AS value_home15,
    max(period) FILTER (series_id = 'INCOME') AS date_income,
    max(value) FILTER (series_id = 'INCOME') AS value_income
FROM bars LEFT JOIN newest USING (date)
GROUP BY symbol, date
