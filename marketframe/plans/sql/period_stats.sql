-- uses: stock_returns
WITH buckets AS (
    SELECT symbol, r, unnest(['weekday', 'week', 'month', 'season', 'year']) AS grain,
        unnest([
            (isodow(date) - 1)::VARCHAR,
            date_trunc('week', date)::DATE::VARCHAR,
            date_trunc('month', date)::DATE::VARCHAR,
            (date_trunc('quarter', date + INTERVAL 1 MONTH) - INTERVAL 1 MONTH)::DATE::VARCHAR,
            date_trunc('year', date)::DATE::VARCHAR]) AS bucket
    FROM stock_returns WHERE r IS NOT NULL)
SELECT symbol, grain, bucket, count(*) AS n, avg(r) AS mean, var_samp(r) AS variance,
    min(r) AS min, max(r) AS max
FROM buckets GROUP BY symbol, grain, bucket
