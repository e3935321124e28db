-- uses: forecast_errors
SELECT symbol, run_id, count(*) AS n, avg(relative_error) AS smape, avg(abs(error)) AS mae,
    sqrt(avg(error ** 2)) AS rmse,
    avg((r BETWEEN returns_lower AND returns_upper)::DOUBLE)
        FILTER (returns_lower IS NOT NULL AND returns_upper IS NOT NULL) AS coverage,
    CASE WHEN min(r) < max(r) THEN var_samp(returns) / var_samp(r) END AS variance_ratio
FROM forecast_errors GROUP BY symbol, run_id
