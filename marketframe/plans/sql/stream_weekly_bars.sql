-- uses: downsample_bars
SELECT symbol, period_start AS week_start, bars, open, high, low, close, volume
FROM downsample_bars WHERE grain = 'week'
