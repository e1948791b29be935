WITH valid AS (
    SELECT *,
        row_number() OVER (PARTITION BY feed, exchange, symbol, name, minute_bucket ORDER BY place)
            AS turn
    FROM all_timing
    WHERE d_status = 'valid'
)
SELECT exchange, name, regime, (b.turn - a.turn)::INT AS step, count(*) AS pair_count,
    count(*) FILTER (sign(a.d_micro) * sign(b.d_micro) = 1) AS same_sign_count,
    count(*) FILTER (sign(a.d_micro) * sign(b.d_micro) = -1) AS opposite_sign_count,
    if(min(a.d_micro) < max(a.d_micro) AND min(b.d_micro) < max(b.d_micro),
        corr(a.d_micro, b.d_micro), NULL) AS correlation
FROM valid a JOIN valid b USING (feed, exchange, symbol, name, minute_bucket, regime)
WHERE b.turn - a.turn BETWEEN 1 AND 10
GROUP BY ALL
