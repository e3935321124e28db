-- uses: weekday_closes
WITH trends AS (
    SELECT symbol, date, close AS value, if(count(*) OVER w = 5, avg(close) OVER w, NULL) AS trend
    FROM weekday_closes
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
    QUALIFY count(*) OVER (PARTITION BY symbol) >= 10),
weekdays AS (
    SELECT symbol, isodow(date) AS weekday,
        avg(value - trend) - avg(avg(value - trend)) OVER (PARTITION BY symbol) AS seasonal
    FROM trends GROUP BY symbol, weekday)
SELECT t.*, seasonal, value - trend - seasonal AS residual
FROM trends t JOIN weekdays w ON w.symbol = t.symbol AND w.weekday = isodow(t.date)
