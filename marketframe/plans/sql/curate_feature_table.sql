-- uses: load_price_history, known_columns
WITH changes AS (
    SELECT *, close / nullif(lag(close) OVER w, 0) - 1 AS returns,
        lead(close) OVER w / nullif(close, 0) - 1 AS target
    FROM load_price_history WINDOW w AS (PARTITION BY source, symbol ORDER BY date)),
peers AS (SELECT * EXCLUDE (source, target) FROM changes WHERE source = 'peer_bars')
SELECT s.* EXCLUDE (source, returns, target), s.target AS returns, k.* EXCLUDE (date),
    COLUMNS(fx1.* EXCLUDE (symbol, date)) AS "\0_fx1",
    COLUMNS(fx2.* EXCLUDE (symbol, date)) AS "\0_fx2",
    COLUMNS(fx3.* EXCLUDE (symbol, date)) AS "\0_fx3",
    COLUMNS(idx1.* EXCLUDE (symbol, date)) AS "\0_idx1",
    COLUMNS(idx2.* EXCLUDE (symbol, date)) AS "\0_idx2",
    COLUMNS(idx3.* EXCLUDE (symbol, date)) AS "\0_idx3",
    COLUMNS(idx4.* EXCLUDE (symbol, date)) AS "\0_idx4",
    COLUMNS(idx5.* EXCLUDE (symbol, date)) AS "\0_idx5",
    COLUMNS(idx6.* EXCLUDE (symbol, date)) AS "\0_idx6",
    COLUMNS(tech1.* EXCLUDE (symbol, date)) AS "\0_tech1",
    COLUMNS(tech2.* EXCLUDE (symbol, date)) AS "\0_tech2",
    COLUMNS(tech3.* EXCLUDE (symbol, date)) AS "\0_tech3",
    COLUMNS(tech4.* EXCLUDE (symbol, date)) AS "\0_tech4",
    COLUMNS(tech5.* EXCLUDE (symbol, date)) AS "\0_tech5",
    COLUMNS(tech6.* EXCLUDE (symbol, date)) AS "\0_tech6"
FROM changes s
JOIN known_columns k ON k.date = s.date
LEFT JOIN peers fx1 ON fx1.date = s.date AND fx1.symbol = 'FX1=X'
LEFT JOIN peers fx2 ON fx2.date = s.date AND fx2.symbol = 'FX2=X'
LEFT JOIN peers fx3 ON fx3.date = s.date AND fx3.symbol = 'FX3=X'
LEFT JOIN peers idx1 ON idx1.date = s.date AND idx1.symbol = '^IDX1'
LEFT JOIN peers idx2 ON idx2.date = s.date AND idx2.symbol = '^IDX2'
LEFT JOIN peers idx3 ON idx3.date = s.date AND idx3.symbol = '^IDX3'
LEFT JOIN peers idx4 ON idx4.date = s.date AND idx4.symbol = '^IDX4'
LEFT JOIN peers idx5 ON idx5.date = s.date AND idx5.symbol = '^IDX5'
LEFT JOIN peers idx6 ON idx6.date = s.date AND idx6.symbol = '^IDX6'
LEFT JOIN peers tech1 ON tech1.date = s.date AND tech1.symbol = 'TECH1'
LEFT JOIN peers tech2 ON tech2.date = s.date AND tech2.symbol = 'TECH2'
LEFT JOIN peers tech3 ON tech3.date = s.date AND tech3.symbol = 'TECH3'
LEFT JOIN peers tech4 ON tech4.date = s.date AND tech4.symbol = 'TECH4'
LEFT JOIN peers tech5 ON tech5.date = s.date AND tech5.symbol = 'TECH5'
LEFT JOIN peers tech6 ON tech6.date = s.date AND tech6.symbol = 'TECH6'
WHERE s.source = 'price_bars'
