-- Timing of both feeds. A gap's distortion is the change in the unclamped lag.
SELECT *,
    row_number() OVER arrival AS place,
    CASE
        WHEN isFirstUpdateAfterResume = 1 THEN 'first_after_resume'
        WHEN place = 1 THEN 'bucket_start'
        WHEN sequence::HUGEINT - lag(sequence) OVER arrival = 1 THEN 'valid'
        ELSE 'sequence_gap'
    END AS d_status,
    if(d_status = 'valid', raw_lag - lag(raw_lag) OVER arrival, NULL) AS d_micro,
    receptionTimeMicro - lag(receptionTimeMicro) OVER arrival AS reception_gap,
    extractionTimeMicro - lag(extractionTimeMicro) OVER arrival AS extraction_gap
FROM all_ticks
WHERE in_session AND raw_lag IS NOT NULL
WINDOW arrival AS (
    PARTITION BY feed, exchange, symbol, name, minute_bucket
    ORDER BY receptionTimeMicro, extractionTimeMicro, sequence, __time, isFirstUpdateAfterResume
)
