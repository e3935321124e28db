-- uses: forecast_errors
SELECT symbol, date_trunc('month', date)::DATE AS month_start, count(*) AS n,
    avg(abs(error)) AS mae, avg(error) AS bias
FROM forecast_errors GROUP BY symbol, month_start
