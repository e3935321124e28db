SELECT DISTINCT symbol, run_id, trained_to, date,
    if(isfinite(returns), returns, NULL) AS returns,
    if(isfinite(returns_lower), returns_lower, NULL) AS returns_lower,
    if(isfinite(returns_upper), returns_upper, NULL) AS returns_upper
FROM forecasts
