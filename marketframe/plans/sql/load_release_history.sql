-- uses: releases
SELECT source, series_id, published AS realtime_start, date, value
FROM releases r WHERE published BETWEEN DATE '2017-01-01' AND DATE '2024-02-29'
QUALIFY row_number() OVER (
    PARTITION BY source, series_id, published, date ORDER BY r.realtime_start DESC) = 1
