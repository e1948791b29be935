SELECT __time, exchange, symbol, name, regime, minute_bucket, run_sign, run_id,
    receptionTimeMicro, d_micro, episode_size_micro
FROM all_run_messages
WHERE feed = 'kucoin'
