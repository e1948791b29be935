SELECT exchange, n AS tick_count,
    len([delay FOR delay IN delays IF delay < 0]) AS early_count,
    len([delay FOR delay IN delays IF delay > 30000000]) AS beyond_chunk_count,
    delays[(n + 1) // 2] AS p50_micro,
    delays[(95 * n + 99) // 100] AS p95_micro,
    delays[(99 * n + 99) // 100] AS p99_micro,
    delays[(999 * n + 999) // 1000] AS p999_micro,
    delays[n] AS max_micro
FROM (
    SELECT exchange, count(*) AS n,
        list_sort(list(receptionTimeMicro - epoch_us(__time))) AS delays
    FROM all_ticks
    GROUP BY ALL
)
