WITH holes AS (
    SELECT exchange, symbol, name,
        lag(sequence) OVER (PARTITION BY exchange, symbol, name ORDER BY sequence) + 1
            AS first_missing,
        sequence - 1 AS last_missing,
        sequence - first_missing AS missing_count,
        bool_or(isFirstUpdateAfterResume = 1) AS ends_at_resume
    FROM all_ticks
    GROUP BY exchange, symbol, name, sequence
)
SELECT *, (
    SELECT count(DISTINCT sequence) FROM late_ticks l
    WHERE l.exchange = h.exchange AND l.symbol = h.symbol AND l.name = h.name
        AND sequence BETWEEN first_missing AND last_missing
) AS recovered_count
FROM holes h
WHERE missing_count > 0
