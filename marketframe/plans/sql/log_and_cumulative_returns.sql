-- uses: stock_returns
SELECT symbol, date, r AS returns, log_r AS log_return,
    exp(sum(log_r) OVER (PARTITION BY symbol ORDER BY date)) - 1 AS cumulative_return
FROM stock_returns
