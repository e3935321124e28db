-- uses: save_return_splits
WITH predicted AS (
    SELECT model_id, symbol, returns, list_reduce([
            term.weight * CASE term.feature
                WHEN 'open' THEN open WHEN 'high' THEN high WHEN 'low' THEN low
                WHEN 'close' THEN close WHEN 'volume' THEN volume WHEN 'dividends' THEN dividends
                WHEN 'stock_splits' THEN stock_splits END
            FOR term IN terms], lambda total, part: total + part, intercept) AS p
    FROM saved_models JOIN save_return_splits USING (symbol)
    WHERE split = 'val' AND returns IS NOT NULL),
means AS (SELECT symbol, avg(returns) AS m FROM save_return_splits WHERE split = 'train' GROUP BY 1),
errors AS (
    SELECT model_id, count(*) AS n,
        avg(if(p = 0 AND returns = 0, 0, 2 * abs(p - returns) / (abs(p) + abs(returns)))) AS smape,
        avg(abs(p - returns)) AS mae, sqrt(avg((p - returns) ** 2)) AS rmse,
        avg(if(m = 0 AND returns = 0, 0, 2 * abs(m - returns) / (abs(m) + abs(returns)))) AS baseline
    FROM predicted LEFT JOIN means USING (symbol) WHERE isfinite(p) GROUP BY 1),
tracked AS (
    SELECT model_id, symbol, coalesce(n, 0) AS n, smape, mae, rmse, baseline AS baseline_smape,
        smape IS NOT NULL AND round(smape, 9) < coalesce(min(round(smape, 9)) OVER w, 3) AS best_yet
    FROM saved_models LEFT JOIN errors USING (model_id)
    WINDOW w AS (
        PARTITION BY symbol ORDER BY model_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(
    model_id = max(model_id) FILTER (best_yet) OVER (PARTITION BY symbol)
    AND round(smape, 9) < round(baseline_smape, 9), false) AS promoted
FROM tracked
