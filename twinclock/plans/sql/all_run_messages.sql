-- Distorted messages of both feeds. A run is known by the last message before it of another sign.
WITH signed AS (
    SELECT *,
        sign(d_micro)::INT AS run_sign,
        abs(d_micro) AS episode_size_micro,
        coalesce(if(d_micro > 0,
            max(place) FILTER (d_micro <= 0) OVER so_far,
            max(place) FILTER (d_micro >= 0) OVER so_far), 0) AS last_other
    FROM all_timing
    WHERE d_status = 'valid'
    WINDOW so_far AS (PARTITION BY feed, exchange, symbol, name, minute_bucket ORDER BY place)
)
SELECT *,
    dense_rank() OVER (
        PARTITION BY feed, exchange, symbol, name, minute_bucket ORDER BY last_other
    ) AS run_id
FROM signed
WHERE d_micro <> 0
