SELECT binanceSymbol, to_timestamp(floor(epoch(__time) / 60) * 60) AS minute_bucket,
    count(*) AS message_count, count(differs) FILTER (is_young) AS fresh_count,
    count(*) FILTER (is_young AND differs) AS mismatch_count,
    avg(differs::INT) FILTER (is_young) AS mismatch_rate
FROM (
    SELECT *, kucoin_value_re <> kucoin_value_ext AS differs,
        EXISTS (
            FROM kucoin_cadence c
            WHERE name = 'mid_price' AND c.regime = p.regime
                AND replace(symbol, '-', '') = binanceSymbol
                AND binanceReceptionTimeMicro - kucoinReceptionTimeMicro < 10 * q_d_arrival_p50
                AND binanceExtractionTimeMicro - kucoinExtractionTimeMicro < 10 * q_d_extraction_p50
        ) AS is_young
    FROM unique_pairs p
)
GROUP BY ALL
