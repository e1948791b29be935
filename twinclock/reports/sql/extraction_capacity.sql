SELECT exchange, service_micro,
    make_timestamptz(received - (received % 60000000 + 60000000) % 60000000) AS minute_bucket,
    count(*) AS update_count, count(*) FILTER (wait > 0) AS waited_count,
    avg(wait) AS mean_wait_micro,
    list(wait ORDER BY wait)[(99 * count(*) + 99) // 100] AS p99_wait_micro,
    max(wait) AS max_wait_micro
FROM (
    SELECT *, max(lead) OVER (PARTITION BY exchange, service_micro ORDER BY place) - lead AS wait
    FROM (
        SELECT exchange, service_micro, receptionTimeMicro AS received,
            row_number() OVER (PARTITION BY exchange, service_micro ORDER BY received) AS place,
            received - place * service_micro AS lead
        FROM (SELECT DISTINCT exchange, symbol, sequence, receptionTimeMicro FROM all_ticks),
            (SELECT unnest([10, 100, 1000])::BIGINT AS service_micro)
    )
)
GROUP BY ALL
