SELECT __time, exchange, symbol, name, value, sequence, receptionTimeMicro, extractionTimeMicro,
    isFirstUpdateAfterResume, delivery_id
FROM (SELECT * FROM all_ticks UNION ALL BY NAME SELECT DISTINCT * FROM late_ticks)
QUALIFY rank() OVER (
    PARTITION BY exchange, symbol, name, sequence, receptionTimeMicro
    ORDER BY delivered_at DESC NULLS LAST, delivery_id DESC
) = 1
