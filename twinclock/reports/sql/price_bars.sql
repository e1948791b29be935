SELECT clock, exchange, symbol, to_timestamp(instant // 1000000) AS bar_start,
    first(value ORDER BY instant, sequence, receptionTimeMicro) AS open_price,
    max(value) AS high_price, min(value) AS low_price,
    last(value ORDER BY instant, sequence, receptionTimeMicro) AS close_price,
    count(*) AS message_count
FROM clocked_prices
GROUP BY ALL
