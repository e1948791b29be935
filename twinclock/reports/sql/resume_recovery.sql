SELECT DISTINCT exchange, symbol, name, receptionTimeMicro AS resume_micro,
    receptionTimeMicro - max(receptionTimeMicro) OVER earlier AS silence_micro,
    count(*) OVER recovery AS message_count,
    max(lag_micro) OVER recovery AS max_lag_micro,
    avg(lag_micro) OVER recovery AS mean_lag_micro
FROM all_ticks
WINDOW stream AS (PARTITION BY exchange, symbol, name ORDER BY receptionTimeMicro),
    earlier AS (stream RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    recovery AS (stream RANGE BETWEEN CURRENT ROW AND 999999 FOLLOWING)
QUALIFY isFirstUpdateAfterResume = 1
