SELECT b.name, b.symbol AS binanceSymbol, b.minute_bucket AS binance_minute,
    b.run_id AS binance_run_id, k.symbol AS kucoinSymbol, k.minute_bucket AS kucoin_minute,
    k.run_id AS kucoin_run_id,
    least(b.run_end_time, k.run_end_time) - greatest(b.run_start_time, k.run_start_time)
        AS overlap_micro,
    b.run_sign = k.run_sign AS same_sign
FROM all_runs b JOIN all_runs k ON b.name = k.name AND b.symbol = replace(k.symbol, '-', '')
WHERE b.feed = 'binance' AND b.exchange = 'EXCHANGE_BINANCE' AND b.run_length >= 3
    AND k.feed = 'kucoin' AND k.exchange = 'EXCHANGE_KUCOIN' AND k.run_length >= 3
    AND overlap_micro >= 0
