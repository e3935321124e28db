-- uses: forecast_errors
SELECT (date - trained_to)::INTEGER AS step, count(*) AS n, count(DISTINCT symbol) AS symbols,
    avg(relative_error) AS smape, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
FROM forecast_errors GROUP BY step
