"""Structured Streaming jobs that keep the star tables and log reports current.

Sources are folders where log files arrive; sinks are batch logs (see
:mod:`encore.streaming.sinks`) that each micro-batch writes idempotently, so a
query that stops at any point restarts from its checkpoint without losing or
repeating rows. Stateful jobs keep their state in Spark's state store with an
event-time watermark that admits rows up to eight days late.
"""
