-- uses: releases
SELECT source, series_id, published AS realtime_start, max(date) AS date,
    last(value ORDER BY date, r.realtime_start) AS value, count(DISTINCT date) AS periods
FROM releases r GROUP BY source, series_id, published
