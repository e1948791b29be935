SELECT ['symbol', 'regime', NULL, 'all'][grouping(regime, binanceSymbol) + 1] AS level,
    regime, binanceSymbol, count(*) AS pair_count,
    avg(is_mismatch) AS mismatch_rate, avg(sign_flip) AS sign_flip_rate,
    avg(if(mid_price_dislocation_bps_re * mid_price_dislocation_bps_ext < 0, 1, 0))
        AS strict_flip_rate,
    avg(abs(error_bps)) AS mean_abs_error_bps, max(abs(error_bps)) AS max_abs_error_bps
FROM dislocation_mismatch
GROUP BY ROLLUP (regime, binanceSymbol)
HAVING pair_count > 0
