-- uses: delivered
SELECT symbol, run_id,
    count(*) FILTER (isodow(date) <= 5) AS weekday_rows,
    count(*) FILTER (isodow(date) > 5) AS weekend_rows,
    avg(returns) FILTER (isodow(date) <= 5) AS weekday_mean,
    avg(returns) FILTER (isodow(date) > 5) AS weekend_mean,
    avg(returns) AS overall_mean,
    first(date ORDER BY returns DESC, date) AS peak_date,
    isodow(peak_date) > 5 AS peak_on_weekend
FROM delivered WHERE returns IS NOT NULL GROUP BY symbol, run_id
