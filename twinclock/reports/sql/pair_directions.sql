-- The price gap of each unique pair and its direction, under each clock that has usable prices.
SELECT *, 10000 * log10(binance_value / partner) AS gap,
    if(abs(gap) > 2, sign(gap), 0)::INT AS direction
FROM (
    SELECT *, unnest(['reception', 'extraction']) AS clock,
        unnest([binanceReceptionTimeMicro, binanceExtractionTimeMicro]) AS instant,
        unnest([kucoin_value_re, kucoin_value_ext]) AS partner
    FROM unique_pairs
)
WHERE isfinite(binance_value + partner) AND least(binance_value, partner) > 0
