-- uses: curate_feature_table, recession_flag, rate_spreads, relative_returns, latest_fundamentals, trailing_pe, event_distance, calendar_features, commodity_period_average
WITH costs AS (
    SELECT symbol, period_end AS date, list(mean_close ORDER BY commodity) AS means
    FROM commodity_period_average GROUP BY ALL)
SELECT symbol, date, close, wide.returns, COLUMNS('^value_'),
    in_recession, mortgage_spread, real_rate, inflation,
    COLUMNS('^close_(fx|tech)'), COLUMNS('^excess_'),
    earnings, cash, dividend, pe, market_pe, relative_pe,
    means[1] AS cost_com1, means[2] AS cost_com2, means[3] AS cost_com3, means[4] AS cost_com4,
    means[5] AS cost_com5, COLUMNS('^days_'),
    year, month, day_of_month, day_of_week, day_of_year, week_of_year, season
FROM curate_feature_table wide
JOIN recession_flag USING (symbol, date)
JOIN rate_spreads USING (symbol, date)
JOIN relative_returns USING (symbol, date)
JOIN latest_fundamentals USING (symbol, date)
JOIN trailing_pe USING (symbol, date)
JOIN event_distance USING (symbol, date)
JOIN calendar_features USING (symbol, date)
ASOF LEFT JOIN costs USING (symbol, date)
