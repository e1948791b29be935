SELECT __time, regime, symbol AS binanceSymbol, sequence AS binanceSequence,
    receptionTimeMicro AS binanceReceptionTimeMicro,
    extractionTimeMicro AS binanceExtractionTimeMicro, value AS binance_value,
    re.sequence AS kucoinSequence_re, re.receptionTimeMicro AS kucoinReceptionTimeMicro,
    re.value AS kucoin_value_re, re.lag_micro AS kucoin_lag_micro,
    ext.sequence AS kucoinSequence_ext, ext.extractionTimeMicro AS kucoinExtractionTimeMicro,
    ext.value AS kucoin_value_ext
FROM message_partners
WHERE exchange = 'EXCHANGE_BINANCE'
