SELECT normalizedSymbol, exchange, symbol, sequence, receptionTimeMicro,
    row_number() OVER (
        PARTITION BY normalizedSymbol ORDER BY receptionTimeMicro, exchange DESC, sequence, symbol
    ) AS position_re,
    row_number() OVER (
        PARTITION BY normalizedSymbol
        ORDER BY extractionTimeMicro, exchange DESC, sequence, symbol, receptionTimeMicro
    ) AS position_ext,
    position_ext - position_re AS displacement
FROM all_messages
WHERE name = 'mid_price' AND raw_lag IS NOT NULL
    AND exchange IN ('EXCHANGE_BINANCE', 'EXCHANGE_KUCOIN')
