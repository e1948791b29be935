-- The clock comparison with its three price gaps and two flags.
SELECT *,
    [
        if(isfinite(ratio) AND ratio > 0, 10000 * log10(ratio), NULL)
        FOR ratio IN [
            binance_value_re / nullif(kucoin_value_re, 0),
            binance_value_ext / nullif(kucoin_value_ext, 0),
            kucoin_value_re / nullif(kucoin_value_ext, 0)
        ]
    ] AS gaps,
    (kucoin_value_re <> kucoin_value_ext)::INT AS is_mismatch,
    if((gaps[1] > 0 AND gaps[2] > 0) OR (gaps[1] < 0 AND gaps[2] < 0), 0, 1) AS sign_flip
FROM clock_comparison
