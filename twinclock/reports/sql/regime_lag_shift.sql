WITH shares AS (
    SELECT *,
        count(*) FILTER (regime = 'calm') OVER up_to
            / nullif(count(*) FILTER (regime = 'calm') OVER stream, 0) AS calm_share,
        count(*) FILTER (regime = 'high') OVER up_to
            / nullif(count(*) FILTER (regime = 'high') OVER stream, 0) AS high_share
    FROM all_timing
    WINDOW stream AS (PARTITION BY exchange, symbol, name), up_to AS (stream ORDER BY lag_micro)
)
SELECT exchange, symbol, name,
    count(*) FILTER (regime = 'calm') AS calm_count,
    count(*) FILTER (regime = 'high') AS high_count,
    list_sort(list(lag_micro) FILTER (regime = 'calm'))[(calm_count + 1) // 2] AS calm_median_micro,
    list_sort(list(lag_micro) FILTER (regime = 'high'))[(high_count + 1) // 2] AS high_median_micro,
    max(abs(calm_share - high_share)) AS ks_distance
FROM shares
GROUP BY exchange, symbol, name
