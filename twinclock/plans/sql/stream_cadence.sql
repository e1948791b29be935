SELECT symbol, name, regime,
    list_sort(list(reception_gap))[(count(*) + 1) // 2]::DOUBLE AS q_d_arrival_p50,
    list_sort(list(extraction_gap))[(count(*) + 1) // 2]::DOUBLE AS q_d_extraction_p50,
    count(*) AS gap_count
FROM all_timing
WHERE feed = 'kucoin' AND d_status = 'valid'
GROUP BY ALL
