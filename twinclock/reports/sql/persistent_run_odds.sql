SELECT regime, run_sign, sum(n)::BIGINT AS pair_count, sum(a + b)::BIGINT AS persistent_count,
    count(*) AS stratum_count,
    sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
FROM (
    SELECT regime, run_sign, count(*) AS n,
        count(*) FILTER (run_length >= 3 AND is_mismatch = 1) AS a,
        count(*) FILTER (run_length >= 3 AND is_mismatch = 0) AS b,
        count(*) FILTER (run_length < 3 AND is_mismatch = 1) AS c,
        count(*) FILTER (run_length < 3 AND is_mismatch = 0) AS d
    FROM mismatch_episodes
    WHERE is_mismatch IS NOT NULL
    GROUP BY regime, run_sign, binanceSymbol, minute_bucket
)
GROUP BY ALL
