-- What a sound store gives: each law finds what it expects in every group.
SELECT table_name, law, count(*) AS group_count, 0::BIGINT AS breach_count,
    sum(amount)::BIGINT AS expected_total, sum(amount)::BIGINT AS found_total
FROM (
    SELECT feed || '_timing' AS table_name, 'row_per_extracted_tick' AS law, count(*) AS amount
    FROM all_ticks WHERE in_session AND raw_lag IS NOT NULL
    GROUP BY feed, minute_bucket, exchange, symbol, name
    UNION ALL
    SELECT 'episode_messages', 'row_per_distorted_tick', count(*)
    FROM episode_messages GROUP BY minute_bucket, exchange, symbol, name
    UNION ALL
    SELECT 'episodes', 'length_counts_messages', run_length FROM episodes
    UNION ALL
    SELECT 'match_reception', 'holds_every_tick', 1
    FROM match_reception GROUP BY binanceSymbol, binanceSequence, __time
    UNION ALL
    SELECT 'match_extraction', 'holds_every_tick', 1
    FROM match_extraction GROUP BY binanceSymbol, binanceSequence, __time
    UNION ALL
    SELECT 'clock_comparison', 'row_per_combination', count(*)
    FROM clock_comparison GROUP BY binanceSymbol, binanceSequence, regime
    UNION ALL
    SELECT 'relative_timing', 'holds_every_pair', 1
    FROM relative_timing GROUP BY binanceSymbol, name, binanceReceptionTimeMicro
    UNION ALL
    SELECT 'stream_metrics', 'counts_messages', count(*)
    FROM kucoin_timing GROUP BY exchange, symbol, name, regime
    UNION ALL
    SELECT 'stream_metrics', 'counts_episodes', count(*)
    FROM episodes GROUP BY exchange, symbol, name, regime, run_sign
    UNION ALL
    SELECT 'persistent_run_quantiles', 'counts_persistent_episodes', count(*)
    FROM episodes WHERE run_length >= 3 GROUP BY regime, run_sign
    UNION ALL
    SELECT 'relative_deciles', 'row_per_hour', 1
    FROM relative_timing GROUP BY floor(epoch(__time) / 3600), binanceSymbol, name, regime
)
GROUP BY table_name, law
