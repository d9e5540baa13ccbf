"""Structured Streaming queries: topic consumers, incremental hourly rollups, poll
metrics and response publishing. Each query is checkpointed; sinks are written from
``foreachBatch`` with partition-level overwrite, so a replayed micro-batch replaces
what it wrote instead of adding to it."""
