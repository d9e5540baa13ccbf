"""candlewick: a Spark-native market-data pipeline.

Landed provider responses and topic messages become validated raw tick and candle
tables, which roll up into hourly price snapshots and open/high/low/close bars,
expire after a retention period, and feed ingestion metrics. Every transformation
is a plain ``DataFrame -> DataFrame`` function, shared by batch jobs and
Structured Streaming queries.
"""

__all__ = ["schemas", "session"]
