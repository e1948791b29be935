SELECT b.clock, b.symbol AS binanceSymbol, shift_micro, count(*) AS pair_count,
    avg(abs(10000 * log10(b.value / k.value))) AS mean_abs_bps
FROM (
    SELECT *, unnest([-20000, -5000, -1000, 0, 1000, 5000, 20000])::BIGINT AS shift_micro
    FROM clocked_prices
    WHERE exchange = 'EXCHANGE_BINANCE'
) b
ASOF JOIN (SELECT * FROM standing_prices WHERE exchange = 'EXCHANGE_KUCOIN') k
    ON b.clock = k.clock AND b.symbol = k.normalizedSymbol AND b.instant + shift_micro >= k.instant
WHERE b.instant + shift_micro - k.instant <= 1000000
GROUP BY ALL
