WITH kucoin AS (
    SELECT * FROM standing_prices WHERE clock = 'reception' AND exchange = 'EXCHANGE_KUCOIN'
), markouts AS (
    SELECT s.clock, regime, horizon_micro,
        direction * 10000 * log10(later.value / initial.value) AS markout
    FROM (
        SELECT *, unnest([1000, 10000, 100000, 1000000])::BIGINT AS horizon_micro
        FROM pair_directions
        WHERE direction <> 0
    ) s
    ASOF JOIN kucoin initial
        ON binanceSymbol = initial.normalizedSymbol AND s.instant >= initial.instant
    ASOF JOIN kucoin later
        ON binanceSymbol = later.normalizedSymbol AND s.instant + horizon_micro >= later.instant
)
SELECT clock, regime, horizon_micro, count(*) AS signal_count,
    count(*) FILTER (markout > 0) AS win_count, count(*) FILTER (markout < 0) AS loss_count,
    avg(markout) AS mean_markout_bps
FROM markouts
GROUP BY ALL
