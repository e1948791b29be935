WITH explained AS (
    SELECT *, kucoin_value_re / nullif(kucoin_value_ext, 0) AS ratio,
        CASE
            WHEN binanceExtractionTimeMicro IS NULL THEN 'binance_unextracted'
            WHEN kucoinSequence_re IS NULL THEN if(kucoinSequence_ext IS NULL, 'unmatched', 'gained')
            WHEN kucoinSequence_ext IS NULL THEN 'lost'
            WHEN kucoinSequence_re = kucoinSequence_ext THEN 'same'
            WHEN kucoin_lag_micro IS NULL THEN 'unextracted'
            WHEN binanceExtractionTimeMicro - kucoinReceptionTimeMicro < kucoin_lag_micro
                THEN 'still_queued'
            ELSE 'overtaken'
        END AS cause
    FROM unique_pairs
)
SELECT binanceSymbol, regime, cause, count(*) AS message_count,
    count(*) FILTER (kucoin_value_re <> kucoin_value_ext) AS mismatch_count,
    avg(if(isfinite(ratio) AND ratio > 0, abs(10000 * log10(ratio)), NULL)) AS mean_abs_error_bps,
    count(*) / sum(count(*)) OVER (PARTITION BY binanceSymbol, regime) AS message_share
FROM explained
GROUP BY binanceSymbol, regime, cause
