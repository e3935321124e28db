-- uses: bars, figures
WITH first_prints AS (
    SELECT * FROM figures WHERE series_id = 'REALOUTPUT'
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY realtime_start) = 1),
known AS (
    SELECT days.date, max(prints.date) AS period_date, list(value ORDER BY prints.date DESC) AS latest
    FROM (SELECT DISTINCT date FROM bars) days JOIN first_prints prints ON published <= days.date
    GROUP BY days.date HAVING count(*) >= 3)
SELECT symbol, date, period_date, latest[1] < latest[2] AND latest[2] < latest[3] AS in_recession
FROM bars LEFT JOIN known USING (date)
