SELECT to_timestamp(floor(epoch(__time) / 3600) * 3600) AS hour_start, exchange, symbol, name,
    count(*) AS row_count, count(raw_lag) AS extracted_count,
    min(__time) AS first_time, max(__time) AS last_time
FROM all_ticks
GROUP BY ALL
