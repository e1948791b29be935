SELECT *,
    pair_count / sum(pair_count) OVER (PARTITION BY binanceSymbol, regime, threshold_bps)
        AS pair_share
FROM (
    SELECT binanceSymbol, regime, threshold_bps,
        if(abs(re) > threshold_bps, sign(re), 0)::INT AS signal_re,
        if(abs(ext) > threshold_bps, sign(ext), 0)::INT AS signal_ext,
        count(*) AS pair_count
    FROM (
        SELECT *, unnest([1, 2, 5]) AS threshold_bps,
            10000 * log10(binance_value / kucoin_value_re) AS re,
            10000 * log10(binance_value / kucoin_value_ext) AS ext
        FROM unique_pairs
        WHERE isfinite(binance_value + kucoin_value_re + kucoin_value_ext)
            AND least(binance_value, kucoin_value_re, kucoin_value_ext) > 0
    )
    GROUP BY ALL
)
