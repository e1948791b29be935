-- Messages with a usable price, once for each clock that they have.
FROM (
    SELECT *, unnest(['reception', 'extraction']) AS clock,
        unnest([receptionTimeMicro, extractionTimeMicro]) AS instant
    FROM all_messages
    WHERE name = 'mid_price' AND isfinite(value) AND value > 0
)
WHERE instant IS NOT NULL
