SELECT exchange, symbol, receptionTimeMicro, isFirstUpdateAfterResume, name, __time, regime,
    lag_micro, d_status, d_micro
FROM all_timing
WHERE feed = 'binance'
