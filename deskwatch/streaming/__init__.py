"""Structured Streaming jobs that update tables incrementally as trades arrive.

Trades must be processed however late they arrive, so no watermark can finalize a day and Spark's
state store would grow without bound. The jobs therefore keep their state in date-partitioned
tables. Each micro-batch reads only the partitions it affects, historical partitions add no
overhead, and state survives executor loss.
"""
