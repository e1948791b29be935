SELECT symbol AS kucoinSymbol, sequence AS kucoinSequence,
    receptionTimeMicro AS kucoinReceptionTimeMicro, regime, value AS kucoin_value,
    re.sequence AS binanceSequence_re, re.value AS binance_value_re,
    ext.sequence AS binanceSequence_ext, ext.value AS binance_value_ext,
    (re.value <> ext.value)::INT AS is_mismatch
FROM message_partners
WHERE exchange = 'EXCHANGE_KUCOIN'
