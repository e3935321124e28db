-- uses: curate_feature_table
SELECT * FROM (
    SELECT symbol, date, COLUMNS(lambda name: name <> 'symbol' AND name NOT LIKE 'date%')::DOUBLE
    FROM curate_feature_table)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (symbol, date))))
