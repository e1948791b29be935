SELECT 'binance_timing' AS table_name, count(*) AS row_count, min(__time) AS first_time,
    max(__time) AS last_time
FROM binance_timing
UNION ALL SELECT 'kucoin_timing', count(*), min(__time), max(__time) FROM kucoin_timing
UNION ALL SELECT 'episode_messages', count(*), min(__time), max(__time) FROM episode_messages
UNION ALL SELECT 'episodes', count(*), min(__time), max(__time) FROM episodes
UNION ALL SELECT 'persistent_run_quantiles', count(*), min(__time), max(__time)
    FROM persistent_run_quantiles
UNION ALL SELECT 'stream_metrics', count(*), min(__time), max(__time) FROM stream_metric_values
UNION ALL SELECT 'match_reception', count(*), min(__time), max(__time) FROM match_reception
UNION ALL SELECT 'match_extraction', count(*), min(__time), max(__time) FROM match_extraction
UNION ALL SELECT 'clock_comparison', count(*), min(__time), max(__time) FROM clock_comparison
UNION ALL SELECT 'relative_timing', count(*), min(__time), max(__time) FROM relative_timing
UNION ALL SELECT 'relative_deciles', count(*), min(__time), max(__time) FROM relative_decile_values
UNION ALL SELECT 'dislocation_mismatch', count(*), min(__time), max(__time)
    FROM dislocation_mismatch
UNION ALL SELECT 'mismatch_episodes', count(*), min(__time), max(__time) FROM mismatch_episodes
