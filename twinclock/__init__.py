"""Timing analysis of market-data feeds whose messages carry two timestamps.

Every tick records when it was received and when its metric was extracted. The jobs in this
package measure how the delay between the two distorts each stream, and how the choice of clock
affects which prices are matched across exchanges.
"""

from twinclock.settings import Period, Settings

__all__ = ["Period", "Settings"]
