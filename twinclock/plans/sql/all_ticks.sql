-- Both feeds, with what many other definitions derive from a single tick.
SELECT *,
    epoch_us(__time) - epoch_us(TIMESTAMPTZ '2026-03-03 14:00:00+00') AS elapsed,
    if(elapsed < 1800000000, 'calm', 'high') AS regime,
    to_timestamp(floor(epoch(__time) / 60) * 60) AS minute_bucket,
    extractionTimeMicro - receptionTimeMicro AS raw_lag,
    if(raw_lag < 0, 0, raw_lag) AS lag_micro,
    if(exchange = 'EXCHANGE_KUCOIN', replace(symbol, '-', ''), symbol) AS normalizedSymbol,
    elapsed BETWEEN 0 AND 3599999999 AS in_session,
    if(name = 'mid_price' AND elapsed BETWEEN 0 AND 3299999999, elapsed // 30000000, NULL) AS chunk
FROM (
    SELECT 'binance' AS feed, * FROM binance_ticks
    UNION ALL BY NAME
    SELECT 'kucoin' AS feed, * FROM kucoin_ticks
)
