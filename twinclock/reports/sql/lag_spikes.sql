SELECT exchange, symbol, name, receptionTimeMicro, lag_micro,
    count(*) OVER baseline AS baseline_count,
    avg(lag_micro) OVER baseline AS baseline_mean_micro
FROM all_timing
WINDOW baseline AS (
    PARTITION BY exchange, symbol, name ORDER BY receptionTimeMicro
    RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_count >= 10
    AND lag_micro::HUGEINT * baseline_count > 10 * sum(lag_micro) OVER baseline
