SELECT *,
    sum(message_count) OVER (PARTITION BY exchange, minute_bucket ORDER BY bucket_low_micro)
        / sum(message_count) OVER (PARTITION BY exchange, minute_bucket) AS cumulative_share
FROM (
    SELECT exchange, minute_bucket, coalesce(low, 0) AS bucket_low_micro, count(*) AS message_count
    FROM all_timing
    ASOF LEFT JOIN (SELECT 1::BIGINT << range AS low FROM range(63)) ON lag_micro >= low
    GROUP BY ALL
)
