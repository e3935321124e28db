WITH files AS (
    SELECT file_id, symbol,
        [string_split(line, ',') FOR line IN regexp_split_to_array(body, '\r?\n') IF line <> '']
            AS lines,
        [replace(lower(trim(name, ' ')), ' ', '_') FOR name IN lines[1]] AS names
    FROM price_files),
lines AS (
    SELECT file_id, symbol, names, unnest(lines) AS fields, generate_subscripts(lines, 1) AS place
    FROM files
    WHERE list_has_all(names, ['date', 'close']) AND len(list_distinct(names)) = len(names)),
cells AS (
    SELECT file_id, symbol, place, unnest(names) AS name, trim(unnest(fields), ' ') AS text
    FROM lines WHERE place > 1 AND len(fields) = len(names)),
numbers AS (
    SELECT *, CASE WHEN regexp_full_match(text, '[-+.\deE]+') AND isfinite(try_cast(text AS DOUBLE))
                   THEN try_cast(text AS DOUBLE) END AS number
    FROM cells),
parsed AS (
    SELECT symbol,
        max(try_cast(text[:10] AS DATE)) FILTER (
            name = 'date' AND try_strptime(text[:19], '%Y-%m-%d %H:%M:%S') IS NOT NULL
            AND regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d')) AS date,
        max(number) FILTER (name = 'open') AS open,
        max(number) FILTER (name = 'high') AS high,
        max(number) FILTER (name = 'low') AS low,
        max(number) FILTER (name = 'close') AS close,
        max(try_cast(text AS BIGINT)) FILTER (
            name = 'volume' AND regexp_full_match(text, '[+-]?\d+')) AS volume,
        max(number) FILTER (name = 'dividends') AS dividends,
        max(number) FILTER (name = 'stock_splits') AS stock_splits,
        file_id, place
    FROM numbers GROUP BY symbol, file_id, place)
SELECT * EXCLUDE (place) FROM parsed WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY file_id DESC, place DESC) = 1
