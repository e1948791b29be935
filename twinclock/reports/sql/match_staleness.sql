SELECT binanceSymbol, regime, count(*) AS message_count,
    count(*) - count(kucoinSequence_re) AS unmatched_count_re,
    count(*) - count(kucoinSequence_ext) AS unmatched_count_ext,
    avg(binanceReceptionTimeMicro - kucoinReceptionTimeMicro) AS mean_age_micro_re,
    avg(binanceExtractionTimeMicro - kucoinExtractionTimeMicro) AS mean_age_micro_ext,
    max(binanceReceptionTimeMicro - kucoinReceptionTimeMicro) AS max_age_micro_re,
    max(binanceExtractionTimeMicro - kucoinExtractionTimeMicro) AS max_age_micro_ext,
    count(*) FILTER (kucoinSequence_re <> kucoinSequence_ext) AS partner_change_count
FROM unique_pairs
GROUP BY ALL
