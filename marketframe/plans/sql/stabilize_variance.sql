-- uses: bars
SELECT symbol, date,
    CASE WHEN close > 0 THEN ln(close) END AS log_close,
    CASE WHEN close >= 0 THEN sqrt(close) END AS sqrt_close,
    cbrt(close) AS cbrt_close,
    CASE WHEN volume > 0 THEN ln(volume) END AS log_volume,
    CASE WHEN volume >= 0 THEN sqrt(volume) END AS sqrt_volume,
    cbrt(volume) AS cbrt_volume
FROM bars
