"""Incremental jobs built on Structured Streaming.

Each call processes the files added to its input table since the last call with the same ``output``
directory, and returns the stored result. Results never depend on arrival order, batch sizes or
restarts: no watermark drops late rows, and every write is tagged with its batch ID, so replaying
a micro-batch after an interruption is idempotent.
"""
