SELECT DISTINCT source, series_id, realtime_start, realtime_start::DATE AS published, date,
    if(isfinite(value), value, NULL) AS value
FROM (SELECT 'macro_releases' AS source, * FROM macro_releases
      UNION ALL SELECT 'regional_releases', * FROM regional_releases)
