-- uses: stock_returns
WITH samples AS (
    SELECT symbol, split, list(x) AS xs, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std
    FROM (SELECT *, round(r, 12) AS x FROM stock_returns WHERE r IS NOT NULL)
    GROUP BY symbol, split)
SELECT s.symbol, s.split, s.n, t.n AS n_train, s.mean - t.mean AS mean_shift,
    s.std / nullif(t.std, 0) AS std_ratio,
    list_max([abs(len([v FOR v IN s.xs IF v <= x]) / s.n - len([v FOR v IN t.xs IF v <= x]) / t.n)
              FOR x IN s.xs || t.xs]) AS ks_distance
FROM samples s JOIN samples t ON t.symbol = s.symbol AND t.split = 'train'
WHERE s.split <> 'train'
