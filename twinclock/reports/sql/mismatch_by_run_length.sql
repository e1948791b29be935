SELECT regime, run_sign, run_length, count(*) AS pair_count,
    count(DISTINCT (kucoinSymbol, minute_bucket, run_id)) AS episode_count,
    count(is_mismatch) AS compared_count, count(*) FILTER (is_mismatch = 1) AS mismatch_count,
    avg(is_mismatch) AS mismatch_rate,
    avg(sign_flip) FILTER (is_mismatch IS NOT NULL) AS sign_flip_rate
FROM mismatch_episodes
GROUP BY ALL
