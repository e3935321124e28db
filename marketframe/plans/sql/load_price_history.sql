-- uses: winning_downloads
SELECT * EXCLUDE (fetch_id) FROM winning_downloads WHERE date >= DATE '2017-01-01'
