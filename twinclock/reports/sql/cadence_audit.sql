WITH supplied AS (
    SELECT symbol, name, regime, count(*) AS versions,
        max(q_d_arrival_p50) AS supplied_arrival_p50,
        max(q_d_extraction_p50) AS supplied_extraction_p50
    FROM (SELECT DISTINCT * FROM kucoin_cadence)
    WHERE q_d_arrival_p50 IS NOT NULL AND q_d_extraction_p50 IS NOT NULL
    GROUP BY ALL
)
SELECT symbol, name, regime, coalesce(gap_count, 0) AS gap_count,
    q_d_arrival_p50 AS measured_arrival_p50, q_d_extraction_p50 AS measured_extraction_p50,
    supplied_arrival_p50, supplied_extraction_p50,
    CASE
        WHEN versions IS NULL THEN 'missing'
        WHEN versions > 1 THEN 'conflicting'
        WHEN q_d_arrival_p50 IS NULL THEN 'unmeasured'
        WHEN 2 * supplied_arrival_p50 < q_d_arrival_p50
            OR 2 * supplied_extraction_p50 < q_d_extraction_p50 THEN 'too_strict'
        WHEN supplied_arrival_p50 > 2 * q_d_arrival_p50
            OR supplied_extraction_p50 > 2 * q_d_extraction_p50 THEN 'too_lax'
        ELSE 'agrees'
    END AS finding
FROM stream_cadence
FULL JOIN supplied USING (symbol, name, regime)
