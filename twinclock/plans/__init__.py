"""Core analysis pipeline: derives timing, episodes, matched pairs and their scores from raw ticks.

``timing``, ``episodes``, ``summaries``, ``matching``, ``messages`` and ``scoring`` contain pure
DataFrame transformations. ``catalog`` composes them into persisted tables, which ``jobs`` builds.
"""
