-- The exact columns of error_quantiles, and the sorted values behind the approximate ones.
SELECT binanceSymbol, regime, measure, count(*) AS value_count, max(abs(bps)) AS max_bps,
    list_sort(list(abs(bps))) AS sizes
FROM (
    SELECT binanceSymbol, regime, unnest(['dislocation_re', 'dislocation_ext', 'error']) AS measure,
        unnest([
            mid_price_dislocation_bps_re, mid_price_dislocation_bps_ext,
            if(is_mismatch = 1, error_bps, NULL)
        ]) AS bps
    FROM dislocation_mismatch
)
WHERE bps IS NOT NULL
GROUP BY ALL
