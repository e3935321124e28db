-- uses: release_revisions
SELECT series_id, date, last_value AS value, last_published AS published, versions
FROM release_revisions WHERE source = 'regional_releases'
QUALIFY date = max(date) OVER (PARTITION BY series_id)
