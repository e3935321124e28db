-- uses: curate_feature_table, feature_cells
WITH train AS (
    SELECT symbol, date, returns FROM curate_feature_table
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date)
        <= floor(count(*) OVER (PARTITION BY symbol) * 0.7::DOUBLE)),
correlations AS (
    SELECT symbol, column_name AS feature, count(*) AS n, corr(value, returns) AS correlation
    FROM train JOIN feature_cells USING (symbol, date)
    WHERE column_name <> 'returns' AND value IS NOT NULL AND returns IS NOT NULL
    GROUP BY symbol, column_name
    HAVING n >= 30 AND min(value) < max(value) AND min(returns) < max(returns))
SELECT symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY round(abs(correlation), 6) DESC, feature)
        ::INTEGER AS place,
    feature, n, correlation
FROM correlations QUALIFY place <= 10
