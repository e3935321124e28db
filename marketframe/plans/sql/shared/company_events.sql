SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount)
FROM corporate_events WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, kind, date ORDER BY event_id DESC) = 1
