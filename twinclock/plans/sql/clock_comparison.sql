-- Both matches cover the same Binance ticks, so here every key is found on both sides.
SELECT r.__time, regime, name, binanceSymbol, binanceSequence,
    binanceReceptionTimeMicro, binanceExtractionTimeMicro,
    r.binance_value AS binance_value_re, x.binance_value AS binance_value_ext,
    kucoinReceptionTimeMicro, kucoinExtractionTimeMicro,
    r.kucoin_value AS kucoin_value_re, x.kucoin_value AS kucoin_value_ext,
    r.kucoinSequence AS kucoinSequence_re, x.kucoinSequence AS kucoinSequence_ext
FROM match_reception r JOIN match_extraction x USING (binanceSymbol, regime, name, binanceSequence)
