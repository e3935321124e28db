-- uses: releases
SELECT * FROM releases WHERE source = 'macro_releases' AND value IS NOT NULL
