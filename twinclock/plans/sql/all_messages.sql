-- The preferred tick of every message.
SELECT *, count(*) OVER message AS copy_count
FROM all_ticks
WINDOW message AS (PARTITION BY exchange, symbol, name, sequence, receptionTimeMicro)
QUALIFY row_number() OVER (
    message
    ORDER BY extractionTimeMicro NULLS LAST, __time, value NULLS LAST, isFirstUpdateAfterResume
) = 1
