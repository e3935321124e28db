-- uses: stock_returns, known_figures
WITH pooled AS (
    SELECT series_id, date, value, next_r FROM stock_returns JOIN known_figures USING (date)
    WHERE next_r IS NOT NULL AND series_id IN ('JOBLESS', 'REALOUTPUT', 'INFLEXP')),
quintiles AS (
    SELECT series_id, [figures[(k * len(figures) + 4) // 5] FOR k IN [1, 2, 3, 4]] AS cuts
    FROM (SELECT series_id, list(value ORDER BY value) AS figures FROM pooled GROUP BY series_id))
SELECT series_id, (1 + len([cut FOR cut IN cuts IF cut < value]))::INTEGER AS bucket,
    year(date)::INTEGER AS year, count(*) AS n, avg(next_r) AS mean, stddev_samp(next_r) AS std,
    min(next_r) AS min, max(next_r) AS max
FROM pooled JOIN quintiles USING (series_id)
GROUP BY ALL
