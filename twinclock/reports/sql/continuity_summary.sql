SELECT exchange, symbol, name, regime, count(*) AS message_count,
    count(*) FILTER (d_status = 'valid') AS valid_count,
    count(*) FILTER (d_status = 'bucket_start') AS bucket_start_count,
    count(*) FILTER (d_status = 'sequence_gap') AS sequence_gap_count,
    count(*) FILTER (d_status = 'first_after_resume') AS first_after_resume_count,
    count(*) FILTER (raw_lag < 0) AS clamped_count,
    count(*) FILTER (d_micro = 0) AS zero_distortion_count,
    count(d_micro) / count(*) AS valid_share
FROM all_timing
GROUP BY ALL
