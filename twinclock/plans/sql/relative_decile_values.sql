-- The sorted values behind the approximate columns of relative_deciles.
WITH weights AS (
    SELECT binanceSymbol, regime, name, binanceReceptionTimeMicro, binanceExtractionTimeMicro,
        count(*) AS weight
    FROM clock_comparison
    GROUP BY ALL
), repeated AS (
    SELECT *, unnest(range(coalesce(weight, 1))) FROM relative_timing NATURAL LEFT JOIN weights
)
SELECT to_timestamp(floor(epoch(__time) / 3600) * 3600) AS __time, binanceSymbol, name, regime,
    list_sort(list(d_lag_micro) FILTER (d_lag_micro IS NOT NULL)) AS d_lag_micro,
    list_sort(list(d_d_micro) FILTER (d_d_micro IS NOT NULL)) AS d_d_micro
FROM repeated
GROUP BY ALL
