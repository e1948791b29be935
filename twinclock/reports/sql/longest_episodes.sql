SELECT exchange, symbol, name, regime, run_sign,
    row_number() OVER (
        PARTITION BY exchange, symbol, name, regime, run_sign
        ORDER BY run_length DESC, run_median_size_micro DESC, minute_bucket, run_id
    )::INT AS place,
    minute_bucket, run_id, run_length, run_median_size_micro,
    run_end_time - run_start_time AS duration_micro, total_distortion_micro
FROM all_runs
WHERE feed = 'kucoin'
QUALIFY place <= 3
