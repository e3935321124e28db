-- uses: winning_downloads
SELECT * EXCLUDE (source) FROM winning_downloads WHERE source = 'price_bars'
