"""Structured Streaming jobs that update tables incrementally as feed files arrive.

Feed data can be arbitrarily late, so no job uses a watermark or drops late ticks. Jobs whose
results can change with late data persist their ticks in a table and recompute only the groups
affected by each micro-batch, using the same code as the batch jobs.
"""
