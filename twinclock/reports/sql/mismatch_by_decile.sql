WITH measured AS (
    FROM (
        SELECT *, unnest(['d_lag_micro', 'd_d_micro']) AS measure,
            unnest([d_lag_micro, d_d_micro]) AS difference
        FROM dislocation_mismatch
    )
    WHERE difference IS NOT NULL
), cut_points AS (
    SELECT measure, binanceSymbol, regime,
        [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT measure, binanceSymbol, regime, list_sort(list(difference)) AS ascending
        FROM measured
        GROUP BY ALL
    )
)
SELECT measure, regime, (1 + len([cut FOR cut IN cuts IF cut < difference]))::INT AS decile,
    count(*) AS pair_count, count(DISTINCT binanceSymbol) AS symbol_count,
    avg(is_mismatch) AS mismatch_rate, avg(sign_flip) AS sign_flip_rate
FROM measured NATURAL JOIN cut_points
GROUP BY 1, 2, 3
