-- uses: winning_downloads
SELECT * EXCLUDE (source, fetch_id) FROM winning_downloads WHERE source = 'price_bars'
