-- uses: delivered, save_return_splits
SELECT symbol, run_id, date, returns, returns_lower, returns_upper, actual, mean_actual
FROM delivered JOIN (
    SELECT symbol, date, returns AS actual, avg(returns) OVER (PARTITION BY symbol) AS mean_actual
    FROM save_return_splits WHERE split = 'val') USING (symbol, date)
