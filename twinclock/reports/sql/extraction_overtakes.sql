SELECT exchange, symbol, name, sequence, receptionTimeMicro, extractionTimeMicro,
    extractionTimeMicro - min(extractionTimeMicro) OVER (
        PARTITION BY exchange, symbol, name ORDER BY receptionTimeMicro
        RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS overtaken_by_micro
FROM all_messages
QUALIFY overtaken_by_micro > 0
