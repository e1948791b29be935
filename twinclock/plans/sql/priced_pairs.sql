-- What dislocation_mismatch holds before any cadence is applied, and the partners' ages.
SELECT __time, binanceSymbol, regime, binanceSequence, kucoin_value_re, kucoin_value_ext,
    binanceReceptionTimeMicro, binanceExtractionTimeMicro, is_mismatch,
    gaps[1] AS mid_price_dislocation_bps_re, gaps[2] AS mid_price_dislocation_bps_ext,
    gaps[3] AS error_bps, sign_flip, d_lag_micro, d_d_micro,
    binance_lag_micro, kucoin_lag_micro, binance_d_micro, kucoin_d_micro,
    binanceReceptionTimeMicro - kucoinReceptionTimeMicro AS age_re,
    binanceExtractionTimeMicro - kucoinExtractionTimeMicro AS age_ext
FROM scored_comparison NATURAL JOIN (SELECT * EXCLUDE (__time) FROM relative_timing)
WHERE is_mismatch IS NOT NULL
