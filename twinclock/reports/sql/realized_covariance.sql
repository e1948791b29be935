WITH clocked AS (
    SELECT *, unnest(['reception', 'extraction']) AS clock,
        unnest([receptionTimeMicro, extractionTimeMicro]) AS ends
    FROM all_messages
    WHERE name = 'mid_price' AND isfinite(value) AND value > 0 AND extractionTimeMicro IS NOT NULL
), points AS (
    SELECT * FROM clocked
    QUALIFY row_number() OVER (
        PARTITION BY clock, normalizedSymbol, regime, exchange, ends
        ORDER BY sequence DESC, receptionTimeMicro DESC, symbol DESC
    ) = 1
), moves AS (
    SELECT clock, normalizedSymbol, regime, exchange, ends, lag(ends) OVER series AS starts,
        10000 * log10(value / lag(value) OVER series) AS bps
    FROM points
    WINDOW series AS (PARTITION BY clock, normalizedSymbol, regime, exchange ORDER BY ends)
    QUALIFY starts IS NOT NULL
), products AS (
    SELECT clock, normalizedSymbol, regime, sum(b.bps * k.bps) AS total
    FROM moves b JOIN moves k USING (clock, normalizedSymbol, regime)
    WHERE b.exchange = 'EXCHANGE_BINANCE' AND k.exchange = 'EXCHANGE_KUCOIN'
        AND b.starts < k.ends AND k.starts < b.ends
    GROUP BY ALL
), sides AS (
    SELECT clock, normalizedSymbol, regime,
        count(*) FILTER (exchange = 'EXCHANGE_BINANCE') AS binance_return_count,
        count(*) FILTER (exchange = 'EXCHANGE_KUCOIN') AS kucoin_return_count,
        sum(bps * bps) FILTER (exchange = 'EXCHANGE_BINANCE') AS binance_variance,
        sum(bps * bps) FILTER (exchange = 'EXCHANGE_KUCOIN') AS kucoin_variance
    FROM moves
    GROUP BY ALL
)
SELECT sides.*, coalesce(total, 0) AS covariance,
    coalesce(total, 0) / nullif(sqrt(binance_variance * kucoin_variance), 0) AS correlation
FROM sides LEFT JOIN products USING (clock, normalizedSymbol, regime)
WHERE binance_return_count > 0 AND kucoin_return_count > 0
