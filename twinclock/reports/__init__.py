"""Exact reports on lag, continuity, episodes, prices and the effect of the clock on signals."""
