WITH placed AS (
    SELECT *, row_number() OVER in_order AS place,
        direction = lag(direction) OVER in_order AND instant - lag(instant) OVER in_order <= 1000000
            AS continues
    FROM pair_directions
    WINDOW in_order AS (
        PARTITION BY clock, binanceSymbol
        ORDER BY instant, binanceSequence, binanceReceptionTimeMicro
    )
), anchored AS (
    SELECT *,
        max(if(continues, NULL, place)) OVER (PARTITION BY clock, binanceSymbol ORDER BY place)
            AS opening
    FROM placed
)
SELECT clock, binanceSymbol,
    row_number() OVER (PARTITION BY clock, binanceSymbol ORDER BY opening) AS spell_id,
    direction, min(instant) AS start_micro, max(instant) AS end_micro, count(*) AS pair_count,
    max(abs(gap)) AS peak_bps
FROM anchored
WHERE direction <> 0
GROUP BY clock, binanceSymbol, opening, direction
