-- Each matched message of either exchange, with its partner from the other under each clock.
WITH taking_part AS (
    SELECT * FROM all_messages
    WHERE chunk IS NOT NULL AND exchange IN ('EXCHANGE_BINANCE', 'EXCHANGE_KUCOIN')
), offered AS (
    SELECT *, unnest([chunk, chunk + 1]) AS serves FROM taking_part
)
SELECT m.__time, m.regime, m.exchange, m.symbol, m.sequence, m.receptionTimeMicro,
    m.extractionTimeMicro, m.value,
    first(o ORDER BY o.receptionTimeMicro DESC, o.sequence DESC, o.symbol DESC)
        FILTER (o.receptionTimeMicro <= m.receptionTimeMicro) AS re,
    first(o ORDER BY o.extractionTimeMicro DESC, o.sequence DESC, o.receptionTimeMicro DESC,
        o.symbol DESC) FILTER (o.extractionTimeMicro <= m.extractionTimeMicro) AS ext
FROM taking_part m
LEFT JOIN offered o
    ON o.normalizedSymbol = m.normalizedSymbol AND o.serves = m.chunk AND o.exchange <> m.exchange
GROUP BY ALL
