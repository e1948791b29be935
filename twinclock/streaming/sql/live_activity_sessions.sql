WITH openings AS (
    SELECT exchange, symbol, __time AS first_time
    FROM all_ticks
    QUALIFY coalesce(
        elapsed - lag(elapsed) OVER (PARTITION BY exchange, symbol ORDER BY elapsed) > 5000000, true
    )
)
SELECT t.exchange, t.symbol, first_time, max(__time) AS last_time, count(*) AS message_count,
    count(*) FILTER (isFirstUpdateAfterResume = 1) AS resume_count
FROM all_ticks t
ASOF JOIN openings o ON t.exchange = o.exchange AND t.symbol = o.symbol AND __time >= first_time
GROUP BY ALL
