-- uses: save_return_splits
SELECT symbol, split, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
    avg(returns) AS mean_return
FROM save_return_splits GROUP BY symbol, split
