"""Structured Streaming jobs that incrementally update tables as files arrive.

These jobs accept arbitrarily late data, so a watermark cannot bound the state store. Most state therefore lives in
the target table itself: each micro-batch is aggregated to one row per key and added to the table.
"""
