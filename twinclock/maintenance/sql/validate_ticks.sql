WITH judged AS (
    SELECT feed, count(exchange) AS row_count,
        count(*) FILTER (exchange <> 'EXCHANGE_' || upper(feed)) AS wrong_exchange,
        count(*) FILTER (NOT in_session) AS outside_session,
        row_count - count(extractionTimeMicro) AS null_extraction,
        row_count - count(value) AS null_value,
        count(*) FILTER (raw_lag < 0) AS negative_lag,
        count(*) FILTER (name = 'mid_price' AND NOT (isfinite(value) AND value > 0)) AS bad_price,
        count(*) FILTER (isFirstUpdateAfterResume NOT IN (0, 1)) AS bad_flag,
        count(*) FILTER (abs(receptionTimeMicro - epoch_us(__time)) > 30000000) AS clock_drift,
        count(*) - count(DISTINCT (
            __time, exchange, symbol, name, value, sequence, receptionTimeMicro,
            extractionTimeMicro, isFirstUpdateAfterResume
        )) AS repeated_row,
        count(*) - count(DISTINCT (exchange, symbol, name, sequence, receptionTimeMicro))
            AS repeated_message
    FROM (SELECT unnest(['binance', 'kucoin']) AS feed) LEFT JOIN all_ticks USING (feed)
    GROUP BY feed
)
SELECT feed || '_ticks' AS table_name, rule, row_count, breach_count
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (feed, row_count)) INTO NAME rule VALUE breach_count)
