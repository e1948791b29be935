SELECT __time, regime, name, binanceSymbol, binanceReceptionTimeMicro, binanceExtractionTimeMicro,
    binance_lag_micro, kucoin_lag_micro, binance_d_micro, kucoin_d_micro,
    binance_lag_micro - kucoin_lag_micro AS d_lag_micro,
    binance_d_micro - kucoin_d_micro AS d_d_micro
FROM clock_comparison
NATURAL LEFT JOIN (
    SELECT name, symbol, receptionTimeMicro, lag_micro, d_micro
    FROM all_timing WHERE feed = 'binance'
) own (name, binanceSymbol, binanceReceptionTimeMicro, binance_lag_micro, binance_d_micro)
NATURAL LEFT JOIN (
    SELECT name, replace(symbol, '-', ''), receptionTimeMicro, lag_micro, d_micro
    FROM all_timing WHERE feed = 'kucoin'
) partner (name, binanceSymbol, kucoinReceptionTimeMicro, kucoin_lag_micro, kucoin_d_micro)
