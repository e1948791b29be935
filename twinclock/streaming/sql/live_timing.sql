SELECT * FROM binance_timing UNION ALL SELECT * FROM kucoin_timing
