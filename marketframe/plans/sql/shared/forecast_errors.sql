-- uses: delivered, stock_returns
SELECT delivered.*, r, returns - r AS error,
    coalesce(2 * abs(returns - r) / nullif(abs(returns) + abs(r), 0), 0) AS relative_error
FROM delivered JOIN stock_returns USING (symbol, date)
WHERE returns IS NOT NULL AND r IS NOT NULL
