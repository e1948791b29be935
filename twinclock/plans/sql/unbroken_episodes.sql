WITH valid AS (
    SELECT *, row_number() OVER arrival AS place, raw_lag - lag(raw_lag) OVER arrival AS d_micro
    FROM all_ticks
    WHERE feed = 'kucoin' AND in_session AND raw_lag IS NOT NULL
    WINDOW arrival AS (
        PARTITION BY exchange, symbol, name
        ORDER BY receptionTimeMicro, extractionTimeMicro, sequence, __time, isFirstUpdateAfterResume
    )
    QUALIFY isFirstUpdateAfterResume <> 1 AND sequence::HUGEINT - lag(sequence) OVER arrival = 1
), signed AS (
    SELECT *,
        coalesce(if(d_micro > 0,
            max(place) FILTER (d_micro <= 0) OVER so_far,
            max(place) FILTER (d_micro >= 0) OVER so_far), 0) AS last_other
    FROM valid
    WINDOW so_far AS (PARTITION BY exchange, symbol, name ORDER BY place)
)
SELECT exchange, symbol, name,
    row_number() OVER (PARTITION BY exchange, symbol, name ORDER BY last_other) AS run_id,
    sign(min(d_micro))::INT AS run_sign,
    count(*) AS run_length,
    list_sort(list(abs(d_micro)))[(count(*) + 1) // 2]::DOUBLE AS run_median_size_micro,
    arg_min(receptionTimeMicro, place) AS run_start_time,
    arg_max(receptionTimeMicro, place) AS run_end_time,
    count(DISTINCT minute_bucket) AS minute_count
FROM signed
WHERE d_micro <> 0
GROUP BY exchange, symbol, name, last_other
