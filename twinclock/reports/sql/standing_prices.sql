-- The price that an exchange shows for an instrument from each instant on, once ties are settled.
SELECT clock, exchange, normalizedSymbol, instant,
    last(value ORDER BY sequence, receptionTimeMicro, symbol) AS value
FROM clocked_prices
GROUP BY ALL
