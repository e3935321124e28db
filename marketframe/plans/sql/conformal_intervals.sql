-- uses: delivered, stock_returns, forecast_errors
WITH radii AS (
    SELECT symbol, run_id, count(*) AS n,
        list_sort(list(abs(error)))[(9 * (count(*) + 1) + 9) // 10] AS radius
    FROM forecast_errors WHERE date - trained_to <= 50 GROUP BY symbol, run_id)
SELECT symbol, run_id, date, coalesce(n, 0) AS n, returns, returns - radius AS lower_bound,
    returns + radius AS upper_bound, r AS actual, abs(r - returns) <= radius AS covered
FROM delivered
LEFT JOIN stock_returns USING (symbol, date)
LEFT JOIN radii USING (symbol, run_id)
WHERE returns IS NOT NULL AND date - trained_to > 50
