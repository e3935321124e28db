-- uses: save_return_splits, compare_forecast_to_actual, score_test_split
SELECT symbol, count(*) AS feature_rows, min(date) AS first_date, max(date) AS last_date,
    count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'val') AS val_rows,
    count(*) FILTER (split = 'test') AS test_rows,
    (SELECT count(*) FROM compare_forecast_to_actual c WHERE c.symbol = s.symbol) AS compared_rows,
    (SELECT count(actual - predictions) FROM score_test_split t WHERE t.symbol = s.symbol)
        AS scored_rows,
    (SELECT avg(abs(actual - predictions)) FROM score_test_split t WHERE t.symbol = s.symbol)
        AS test_mae
FROM save_return_splits s GROUP BY symbol
