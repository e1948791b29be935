WITH RECURSIVE symbols AS (
    SELECT exchange, symbol, list(DISTINCT receptionTimeMicro // 1000000) AS seconds
    FROM all_ticks
    WHERE raw_lag >= 100000
    GROUP BY ALL
), nearest AS (
    SELECT exchange, a.symbol,
        first(b.symbol ORDER BY
            len(list_intersect(a.seconds, b.seconds)) / list_unique(a.seconds || b.seconds) DESC,
            b.symbol) AS other
    FROM symbols a JOIN symbols b USING (exchange)
    WHERE a.symbol <> b.symbol AND list_has_any(a.seconds, b.seconds)
    GROUP BY ALL
), links AS (
    SELECT exchange, unnest([symbol, other]) AS member, unnest([other, symbol]) AS onward
    FROM nearest
), reached AS (
    SELECT exchange, symbol, len(seconds) AS stalled_seconds, symbol AS member FROM symbols
    UNION
    SELECT exchange, symbol, stalled_seconds, onward FROM reached NATURAL JOIN links
)
SELECT exchange, symbol, stalled_seconds, min(member) AS group_symbol, count(*) AS group_size
FROM reached
GROUP BY ALL
