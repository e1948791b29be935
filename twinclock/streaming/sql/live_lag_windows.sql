SELECT exchange, symbol, to_timestamp(30 * half_minute) AS window_start,
    count(*) AS message_count, count(*) / 60 AS message_rate_per_second,
    count(*) - count(lag_micro) AS unextracted_count,
    avg(lag_micro) AS mean_lag_micro, max(lag_micro) AS max_lag_micro
FROM (SELECT *, floor(epoch(__time) / 30) - unnest([0, 1]) AS half_minute FROM all_ticks)
GROUP BY ALL
