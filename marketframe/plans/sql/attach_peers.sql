-- uses: bars, peer_returns
SELECT b.symbol, b.date,
    max(p.close) FILTER (p.symbol = 'COM1=F') AS close_com1,
    max(p.r) FILTER (p.symbol = 'COM1=F') AS returns_com1,
    max(p.close) FILTER (p.symbol = 'COM2=F') AS close_com2,
    max(p.r) FILTER (p.symbol = 'COM2=F') AS returns_com2,
    max(p.close) FILTER (p.symbol = 'COM3=F') AS close_com3,
    max(p.r) FILTER (p.symbol = 'COM3=F') AS returns_com3,
    max(p.close) FILTER (p.symbol = 'COM4=F') AS close_com4,
    max(p.r) FILTER (p.symbol = 'COM4=F') AS returns_com4,
    max(p.close) FILTER (p.symbol = 'COM5=F') AS close_com5,
    max(p.r) FILTER (p.symbol = 'COM5=F') AS returns_com5
FROM bars b LEFT JOIN peer_returns p ON p.date = b.date
GROUP BY b.symbol, b.date
