-- uses: bars
SELECT symbol, date, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
    day(date)::INTEGER AS day_of_month, (isodow(date) - 1)::INTEGER AS day_of_week,
    dayofyear(date)::INTEGER AS day_of_year, weekofyear(date)::INTEGER AS week_of_year,
    CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) <= 5 THEN 'spring'
         WHEN month(date) <= 8 THEN 'summer' ELSE 'autumn' END AS season,
    date::TIMESTAMP AS midnight
FROM bars
