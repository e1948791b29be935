WITH readings AS (
    SELECT exchange, symbol, name, receptionTimeMicro AS read_at, arg_max(value, sequence) AS value
    FROM all_messages
    WHERE isfinite(value)
    GROUP BY ALL
)
SELECT m.exchange, m.symbol, sequence, receptionTimeMicro, m.value AS mid_price,
    s.value AS spread, receptionTimeMicro - s.read_at AS spread_age_micro,
    i.value AS book_imbalance, receptionTimeMicro - i.read_at AS book_imbalance_age_micro
FROM all_messages m
ASOF LEFT JOIN (FROM readings WHERE name = 'spread') s
    ON m.exchange = s.exchange AND m.symbol = s.symbol AND receptionTimeMicro >= s.read_at
ASOF LEFT JOIN (FROM readings WHERE name = 'book_imbalance') i
    ON m.exchange = i.exchange AND m.symbol = i.symbol AND receptionTimeMicro >= i.read_at
WHERE m.name = 'mid_price'
