WITH lengths AS (
    SELECT exchange, regime, run_sign, run_length, count(*) AS episode_count,
        avg(run_median_size_micro) AS mean_size_micro
    FROM all_runs
    GROUP BY ALL
)
SELECT exchange, regime, run_sign, l.run_length, l.episode_count,
    sum(o.episode_count) FILTER (o.run_length >= l.run_length) / sum(o.episode_count)
        AS episode_share_at_least,
    sum(o.episode_count * o.run_length) FILTER (o.run_length >= l.run_length)
        / sum(o.episode_count * o.run_length) AS message_share_at_least,
    l.mean_size_micro
FROM lengths l JOIN lengths o USING (exchange, regime, run_sign)
GROUP BY ALL
