SELECT exchange, regime, n AS message_count,
    lags[(n + 1) // 2] AS p50_micro,
    lags[(95 * n + 99) // 100] AS p95_micro,
    lags[(99 * n + 99) // 100] AS p99_micro,
    lags[(999 * n + 999) // 1000] AS p999_micro,
    lags[n] AS max_micro,
    list_avg(lags) AS mean_micro
FROM (
    SELECT exchange, regime, count(*) AS n, list_sort(list(lag_micro)) AS lags
    FROM all_timing
    GROUP BY ALL
)
