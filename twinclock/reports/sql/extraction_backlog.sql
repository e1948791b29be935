-- The backlog is read at every event, and at the first instant of each second that has one.
WITH events AS (
    SELECT exchange, unnest([receptionTimeMicro, extractionTimeMicro]) AS instant,
        unnest([1, -1]) AS step
    FROM all_ticks
    WHERE raw_lag > 0
), readings AS (
    SELECT *, sum(step) OVER (PARTITION BY exchange ORDER BY instant)::BIGINT AS backlog
    FROM (
        FROM events
        UNION ALL
        SELECT DISTINCT exchange, instant // 1000000 * 1000000, 0 FROM events
    )
)
SELECT exchange, to_timestamp(instant // 1000000) AS second_start,
    count(*) FILTER (step = 1) AS received_count,
    count(*) FILTER (step = -1) AS extracted_count,
    max(backlog) AS peak_backlog,
    arg_max(backlog, instant) AS end_backlog
FROM readings
GROUP BY ALL
