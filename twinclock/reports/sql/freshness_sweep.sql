WITH limits AS (
    SELECT p.*, q_d_arrival_p50, q_d_extraction_p50
    FROM priced_pairs p
    JOIN kucoin_cadence c ON (replace(c.symbol, '-', ''), c.regime) = (binanceSymbol, p.regime)
    WHERE c.name = 'mid_price'
), cases AS (
    SELECT factor, unnest(['calm', 'high']) AS regime
    FROM (SELECT unnest([1, 2, 5, 10, 20, 50, 100]) AS factor)
)
SELECT factor, cases.regime, count(is_mismatch) AS pair_count,
    count(*) FILTER (is_mismatch = 1) AS mismatch_count,
    count(*) FILTER (sign_flip = 1) AS sign_flip_count,
    avg(is_mismatch) AS mismatch_rate
FROM cases
LEFT JOIN limits ON limits.regime = cases.regime
    AND age_re < factor * q_d_arrival_p50 AND age_ext < factor * q_d_extraction_p50
GROUP BY ALL
