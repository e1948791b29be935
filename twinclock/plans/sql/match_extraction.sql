-- All candidates of a Binance tick, of which those with the greatest clock are kept.
SELECT b.__time, b.normalizedSymbol, b.symbol AS binanceSymbol, b.regime, b.name,
    b.sequence AS binanceSequence, b.extractionTimeMicro AS binanceExtractionTimeMicro,
    b.value AS binance_value, k.sequence AS kucoinSequence,
    k.extractionTimeMicro AS kucoinExtractionTimeMicro, k.value AS kucoin_value
FROM (SELECT * FROM all_ticks WHERE exchange = 'EXCHANGE_BINANCE' AND chunk IS NOT NULL) b
LEFT JOIN (
    SELECT *, unnest([chunk, chunk + 1]) AS serves FROM all_ticks WHERE exchange = 'EXCHANGE_KUCOIN'
) k ON k.normalizedSymbol = b.symbol AND k.serves = b.chunk
    AND k.extractionTimeMicro <= b.extractionTimeMicro
QUALIFY rank() OVER (
    PARTITION BY b.symbol, b.chunk, b.extractionTimeMicro ORDER BY k.extractionTimeMicro DESC
) = 1
