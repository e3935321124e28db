-- uses: releases
SELECT source, series_id, date, count(*) AS versions,
    min(published) AS first_published, arg_min(value, realtime_start) AS first_value,
    max(published) AS last_published, arg_max(value, realtime_start) AS last_value,
    (first_published - date)::INTEGER AS delay_days, last_value - first_value AS revision
FROM releases WHERE value IS NOT NULL GROUP BY source, series_id, date
