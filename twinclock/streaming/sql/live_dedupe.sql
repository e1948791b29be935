SELECT * FROM binance_ticks UNION SELECT * FROM kucoin_ticks
