"""Structured Streaming jobs.

Clinical messages must be processed however late they arrive, so no job uses a watermark or Spark's
state store. State is kept in time-sorted tables: each micro-batch reads only the affected minutes
and writes only changed rows. Writes are tagged with the batch label, which makes replays after a
crash idempotent.
"""
