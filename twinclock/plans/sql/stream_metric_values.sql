-- The exact columns of stream_metrics, and the sorted values behind each approximate one.
WITH lag_part AS (
    SELECT exchange, symbol, name, regime, min(__time) AS __time,
        list_sort(list(lag_micro)) AS lags
    FROM kucoin_timing
    GROUP BY ALL
), run_part AS (
    SELECT exchange, symbol, name, regime, run_sign,
        list_sort(list(run_length)) AS lengths,
        coalesce(list(run_length) FILTER (run_length > 2), []) AS long_lengths,
        list_sort(list(run_median_size_micro) FILTER (run_length > 2)) AS long_sizes,
        list_sort(list(run_median_size_micro) FILTER (run_length < 3)) AS short_sizes
    FROM episodes
    GROUP BY ALL
)
SELECT *,
    len(lags) AS message_count,
    len(lags) / 1800 AS message_rate_per_second,
    list_avg(lags) AS mean_d0_micro,
    ['compression', NULL, 'stretching'][run_sign + 2] AS run_type,
    len(lengths) AS episode_count,
    list_sum(lengths)::BIGINT AS total_run_transitions,
    coalesce(list_sum(long_lengths), len(long_lengths))::BIGINT AS persistent_run_transitions,
    persistent_run_transitions / total_run_transitions AS persistent_run_share,
    len(long_lengths) AS persistent_episode_count,
    list_stddev_samp(long_sizes) AS std_persistent_run_size_micro,
    list_stddev_samp(short_sizes) AS std_non_persistent_run_size_micro
FROM lag_part NATURAL LEFT JOIN run_part
