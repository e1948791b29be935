SELECT __time, exchange, symbol, name, value, sequence, receptionTimeMicro, extractionTimeMicro,
    isFirstUpdateAfterResume, copy_count
FROM all_messages
