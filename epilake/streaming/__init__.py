"""Streaming jobs that maintain the same tables as the batch pipeline.

Lines can arrive arbitrarily late, so no watermark could safely evict state. Where state would grow
with the data, the jobs keep it in partitioned tables instead of a state store and make every
micro-batch idempotent. This also lets them restart without losing or duplicating rows.
"""
