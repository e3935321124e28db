-- uses: save_return_splits, current_models
SELECT symbol, date, model_id, returns AS actual, if(isfinite(total), total, NULL) AS predictions
FROM (
    SELECT *, list_reduce([
            term.weight * CASE term.feature
                WHEN 'open' THEN open WHEN 'high' THEN high WHEN 'low' THEN low
                WHEN 'close' THEN close WHEN 'volume' THEN volume WHEN 'dividends' THEN dividends
                WHEN 'stock_splits' THEN stock_splits END
            FOR term IN terms], lambda total, part: total + part, intercept) AS total
    FROM save_return_splits LEFT JOIN current_models USING (symbol) WHERE split = 'test')
