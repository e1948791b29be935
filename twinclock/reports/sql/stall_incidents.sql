WITH stalled AS (
    SELECT * FROM all_ticks WHERE raw_lag >= 100000
), openings AS (
    SELECT DISTINCT exchange, receptionTimeMicro AS start_micro
    FROM stalled s
    WHERE NOT EXISTS (
        FROM stalled o
        WHERE o.exchange = s.exchange AND o.receptionTimeMicro < s.receptionTimeMicro
            AND o.extractionTimeMicro >= s.receptionTimeMicro
    )
)
SELECT s.exchange, start_micro, max(extractionTimeMicro) AS end_micro, count(*) AS message_count,
    count(DISTINCT symbol) AS symbol_count, max(raw_lag) AS max_lag_micro
FROM stalled s ASOF JOIN openings o ON s.exchange = o.exchange AND receptionTimeMicro >= start_micro
GROUP BY ALL
