WITH chunks AS (
    SELECT unnest(['reception', 'extraction']) AS clock,
        TIMESTAMPTZ '2026-03-03 14:00:00+00' + to_seconds(30 * range) AS chunk_start,
        chunk_start - to_seconds(if(range = 0, 0, 30)) AS read_from
    FROM range(110)
), matches AS (
    SELECT 'reception' AS clock, __time, kucoinSequence FROM match_reception
    UNION ALL
    SELECT 'extraction', __time, kucoinSequence FROM match_extraction
)
SELECT chunks.*, count(__time) AS row_count, count(kucoinSequence) AS matched_count
FROM chunks
LEFT JOIN matches
    ON matches.clock = chunks.clock AND to_timestamp(floor(epoch(__time) / 30) * 30) = chunk_start
GROUP BY ALL
