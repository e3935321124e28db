-- uses: stock_returns, peer_returns
SELECT s.symbol, s.date, s.r AS returns,
    s.r - max(p.r) FILTER (p.symbol = '^IDX1') AS excess_idx1,
    s.r - max(p.r) FILTER (p.symbol = '^IDX2') AS excess_idx2,
    s.r - max(p.r) FILTER (p.symbol = '^IDX3') AS excess_idx3,
    s.r - max(p.r) FILTER (p.symbol = '^IDX4') AS excess_idx4,
    s.r - max(p.r) FILTER (p.symbol = '^IDX5') AS excess_idx5,
    s.r - max(p.r) FILTER (p.symbol = '^IDX6') AS excess_idx6
FROM stock_returns s LEFT JOIN peer_returns p ON p.date = s.date
GROUP BY s.symbol, s.date, s.r
