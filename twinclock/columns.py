"""Column names, keys and exchange labels defined by the tick table schema."""

TIME = "__time"
RECEPTION = "receptionTimeMicro"
EXTRACTION = "extractionTimeMicro"
RESUMED = "isFirstUpdateAfterResume"

STREAM_KEY = ("exchange", "symbol", "name")
# Reception time comes first because Spark resolves most sort comparisons on the first key alone.
MESSAGE_KEY = (RECEPTION, "sequence", *STREAM_KEY)

BINANCE = "EXCHANGE_BINANCE"
KUCOIN = "EXCHANGE_KUCOIN"
# Expected exchange for each tick table.
FEEDS = {"binance_ticks": BINANCE, "kucoin_ticks": KUCOIN}

CALM = "calm"
HIGH = "high"

# Maps each clock to its column in the tick tables.
CLOCKS = {"reception": RECEPTION, "extraction": EXTRACTION}


def side_clock_column(side: str, clock: str) -> str:
    """Return the clock column name for one side of a pair, e.g. ``binanceReceptionTimeMicro``."""
    return f"{side}{clock.capitalize()}TimeMicro"
