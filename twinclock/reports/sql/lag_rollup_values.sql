-- The exact columns of lag_sketch_rollup, and the sorted lags behind the approximate ones.
SELECT ['symbol', 'regime', NULL, 'exchange'][grouping(regime, symbol) + 1] AS level,
    exchange, regime, symbol, count(*) AS message_count,
    min(lag_micro) AS min_lag_micro, max(lag_micro) AS max_lag_micro,
    list_sort(list(lag_micro)) AS lags
FROM all_timing
GROUP BY exchange, ROLLUP (regime, symbol)
