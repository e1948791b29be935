SELECT *,
    CASE 0 WHEN binance_count THEN 'kucoin_only' WHEN kucoin_count THEN 'binance_only'
        ELSE 'both' END AS coverage,
    (
        SELECT count(DISTINCT regime) FROM kucoin_cadence
        WHERE replace(symbol, '-', '') = normalizedSymbol AND name = 'mid_price'
            AND q_d_arrival_p50 + q_d_extraction_p50 IS NOT NULL
    ) AS cadence_regime_count
FROM (
    SELECT normalizedSymbol,
        count(*) FILTER (exchange = 'EXCHANGE_BINANCE') AS binance_count,
        count(*) FILTER (exchange = 'EXCHANGE_KUCOIN') AS kucoin_count,
        count(DISTINCT symbol) FILTER (exchange = 'EXCHANGE_KUCOIN') AS kucoin_symbol_count
    FROM all_ticks
    WHERE name = 'mid_price'
    GROUP BY ALL
)
WHERE binance_count + kucoin_count > 0
