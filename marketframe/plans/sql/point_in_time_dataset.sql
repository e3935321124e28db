-- uses: stock_returns, known_columns
SELECT symbol, date, close, next_r AS returns, k.* EXCLUDE (date), split
FROM stock_returns JOIN known_columns k USING (date)
