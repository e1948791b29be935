SELECT exchange, symbol, name, value, sequence, receptionTimeMicro, extractionTimeMicro,
    count(*) OVER stream AS update_count
FROM all_ticks
WHERE isfinite(value)
WINDOW stream AS (PARTITION BY exchange, symbol, name)
QUALIFY update_count = row_number() OVER (
    stream ORDER BY receptionTimeMicro, sequence, extractionTimeMicro NULLS FIRST, value
)
