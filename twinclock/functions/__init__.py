"""Column expressions for times, ticks and prices, using only built-in Spark functions."""
