SELECT p.* EXCLUDE (age_re, age_ext), q_d_arrival_p50, q_d_extraction_p50
FROM priced_pairs p
JOIN stream_cadence c ON (replace(c.symbol, '-', ''), c.regime) = (binanceSymbol, p.regime)
WHERE c.name = 'mid_price' AND age_re < 10 * q_d_arrival_p50 AND age_ext < 10 * q_d_extraction_p50
