WITH kucoin AS (
    SELECT DISTINCT ON (normalizedSymbol, receptionTimeMicro) *
    FROM all_ticks
    WHERE exchange = 'EXCHANGE_KUCOIN' AND name = 'mid_price'
    ORDER BY sequence DESC, value DESC NULLS LAST
)
SELECT b.symbol AS binanceSymbol, b.sequence AS binanceSequence,
    b.receptionTimeMicro AS binanceReceptionTimeMicro, b.value AS binance_value,
    k.sequence AS kucoinSequence, k.receptionTimeMicro AS kucoinReceptionTimeMicro,
    k.value AS kucoin_value, b.receptionTimeMicro - k.receptionTimeMicro AS age_micro
FROM all_ticks b
ASOF LEFT JOIN kucoin k
    ON b.symbol = k.normalizedSymbol AND b.receptionTimeMicro >= k.receptionTimeMicro
WHERE b.exchange = 'EXCHANGE_BINANCE' AND b.name = 'mid_price'
