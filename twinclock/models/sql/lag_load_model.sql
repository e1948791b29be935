WITH loaded AS (
    SELECT *, ln(1 + lag_micro) AS y,
        ln(count(*) OVER (PARTITION BY exchange, receptionTimeMicro // 1000000)) AS x
    FROM all_timing
)
SELECT exchange, symbol, regime, count(*) AS message_count,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM loaded
GROUP BY ALL
