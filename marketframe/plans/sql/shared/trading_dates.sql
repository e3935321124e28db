-- uses: bars
SELECT DISTINCT date FROM bars
