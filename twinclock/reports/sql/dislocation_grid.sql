SELECT *, 10000 * log10(binance_value / kucoin_value) AS dislocation_bps
FROM (
    SELECT clock, normalizedSymbol, to_timestamp(point) AS grid_time,
        arg_max(value, instant) FILTER (exchange = 'EXCHANGE_BINANCE') AS binance_value,
        arg_max(value, instant) FILTER (exchange = 'EXCHANGE_KUCOIN') AS kucoin_value
    FROM (SELECT *, instant // 1000000 + unnest(range(32)) AS point FROM standing_prices)
    WHERE point * 1000000 - instant BETWEEN 0 AND 29999999
        AND point - epoch(TIMESTAMPTZ '2026-03-03 14:00:00+00') BETWEEN 0 AND 3599
    GROUP BY ALL
)
WHERE dislocation_bps IS NOT NULL
