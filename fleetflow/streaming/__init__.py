"""Structured Streaming forms of the event-driven jobs.

Every stream checkpoints its progress; sinks are written per micro-batch into a folder
named by the batch id (``foreachBatch``), so a batch replayed after a failure replaces
its own output instead of adding to it.  Late rows are never dropped: no stream uses a
watermark that discards data.
"""
