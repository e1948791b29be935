WITH inputs AS (
    SELECT symbol, regime AS period,
        count(DISTINCT (sequence, receptionTimeMicro)) AS message_count, count(*) AS tick_count
    FROM all_ticks
    WHERE exchange = 'EXCHANGE_BINANCE' AND chunk IS NOT NULL
    GROUP BY ALL
)
SELECT symbol AS binanceSymbol, period AS regime, message_count, tick_count,
    (SELECT count(*) FROM match_reception t WHERE t.binanceSymbol = symbol AND t.regime = period)
        AS match_reception_rows,
    (SELECT count(*) FROM match_extraction t WHERE t.binanceSymbol = symbol AND t.regime = period)
        AS match_extraction_rows,
    (SELECT count(*) FROM clock_comparison t WHERE t.binanceSymbol = symbol AND t.regime = period)
        AS clock_comparison_rows,
    (SELECT count(*) FROM relative_timing t WHERE t.binanceSymbol = symbol AND t.regime = period)
        AS relative_timing_rows,
    (SELECT count(*) FROM dislocation_mismatch t
        WHERE t.binanceSymbol = symbol AND t.regime = period) AS dislocation_mismatch_rows,
    (SELECT count(*) FROM mismatch_episodes t WHERE t.binanceSymbol = symbol AND t.regime = period)
        AS mismatch_episodes_rows
FROM inputs
