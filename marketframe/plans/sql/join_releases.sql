-- uses: bars, clean_releases
SELECT symbol, b.date,
    max(r.date) FILTER (series_id = 'INFLEXP') AS date_inflexp,
    max(value) FILTER (series_id = 'INFLEXP') AS value_inflexp,
    max(r.date) FILTER (series_id = 'PRICEIDX') AS date_priceidx,
    max(value) FILTER (series_id = 'PRICEIDX') AS value_priceidx,
    max(r.date) FILTER (series_id = 'JOBLESS') AS date_jobless,
    max(value) FILTER (series_id = 'JOBLESS') AS value_jobless,
    max(r.date) FILTER (series_id = 'NOMOUTPUT') AS date_nomoutput,
    max(value) FILTER (series_id = 'NOMOUTPUT') AS value_nomoutput,
    max(r.date) FILTER (series_id = 'REALOUTPUT') AS date_realoutput,
    max(value) FILTER (series_id = 'REALOUTPUT') AS value_realoutput,
    max(r.date) FILTER (series_id = 'POLICYRATE') AS date_policyrate,
    max(value) FILTER (series_id = 'POLICYRATE') AS value_policyrate,
    max(r.date) FILTER (series_id = 'REALRATE') AS date_realrate,
    max(value) FILTER (series_id = 'REALRATE') AS value_realrate,
    max(r.date) FILTER (series_id = 'HOME30') AS date_home30,
    max(value) FILTER (series_id = 'HOME30') AS value_home30,
    max(r.date) FILTER (series_id = 'HOME15') AS date_home15,
    max(value) FILTER (series_id = 'HOME15') AS value_home15,
    max(r.date) FILTER (series_id = 'INCOME') AS date_income,
    max(value) FILTER (series_id = 'INCOME') AS value_income
FROM bars b LEFT JOIN clean_releases r ON r.source = 'macro_releases' AND r.realtime_start = b.date
GROUP BY symbol, b.date
