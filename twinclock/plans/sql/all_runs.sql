-- Runs of both feeds.
SELECT min(__time) AS __time, exchange, symbol, name, regime, minute_bucket, run_sign, run_id,
    count(*) AS run_length,
    list_sort(list(episode_size_micro))[(count(*) + 1) // 2]::DOUBLE AS run_median_size_micro,
    arg_min(receptionTimeMicro, place) AS run_start_time,
    arg_max(receptionTimeMicro, place) AS run_end_time,
    sum(d_micro)::BIGINT AS total_distortion_micro,
    feed
FROM all_run_messages
GROUP BY ALL
