WITH offered AS (
    SELECT *, unnest([chunk, chunk + 1]) AS serves
    FROM all_messages
    WHERE chunk IS NOT NULL AND exchange = 'EXCHANGE_KUCOIN'
), waiting AS (
    SELECT *, unnest([0, 1000, 10000, 100000, 1000000]::BIGINT[]) AS wait_micro
    FROM all_messages
    WHERE chunk IS NOT NULL AND exchange = 'EXCHANGE_BINANCE' AND extractionTimeMicro IS NOT NULL
), partners AS (
    SELECT b.symbol, b.regime, b.wait_micro, b.sequence, b.receptionTimeMicro,
        max({'at': k.receptionTimeMicro, 'n': k.sequence, 's': k.symbol, 'price': k.value}) AS best,
        max({'at': k.receptionTimeMicro, 'n': k.sequence, 's': k.symbol, 'price': k.value})
            FILTER (k.extractionTimeMicro <= b.extractionTimeMicro + b.wait_micro) AS live
    FROM waiting b
    JOIN offered k ON k.normalizedSymbol = b.symbol AND k.serves = b.chunk
        AND k.receptionTimeMicro <= b.receptionTimeMicro
    GROUP BY ALL
)
SELECT symbol AS binanceSymbol, regime, wait_micro, count(*) AS pair_count,
    count(*) FILTER (best.at = live.at AND best.n = live.n AND best.s = live.s) AS recovered_count,
    count(*) FILTER (live.at IS NULL) AS unmatched_count,
    count(*) FILTER (best.price <> live.price) AS mismatch_count,
    avg(CASE WHEN isfinite(best.price) AND isfinite(live.price) AND best.price > 0 AND live.price > 0
        THEN abs(10000 * log10(best.price / live.price)) END) AS mean_abs_error_bps
FROM partners
GROUP BY symbol, regime, wait_micro
