-- uses: stock_returns
WITH series AS (
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY date) AS t,
        r - avg(r) OVER s AS d, count(*) OVER s AS n,
        CASE WHEN min(r) OVER s < max(r) OVER s THEN var_pop(r) OVER s * n END AS squares
    FROM stock_returns WHERE r IS NOT NULL WINDOW s AS (PARTITION BY symbol))
SELECT a.symbol, (a.t - b.t)::INTEGER AS lag, a.n, sum(a.d * b.d) / any_value(a.squares) AS acf,
    1.96 / sqrt(a.n) AS band, abs(acf) > band AS significant
FROM series a JOIN series b ON b.symbol = a.symbol AND b.t BETWEEN a.t - 20 AND a.t - 1
GROUP BY a.symbol, lag, a.n
