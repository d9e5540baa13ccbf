"""SQL database tables that dashboards read: append rows, read columns back.

Writes go through Spark's JDBC writer in batched inserts, one connection per task; the
number of concurrent connections is capped by ``max_connections`` (the frame is
repartitioned to that many before the write, which leaves
the stages before it as they are). Reads can be split on a numeric
or time column so several tasks read ranges in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.decimals import history_decimal


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000, max_connections: int = 16) -> None:
    """Append ``df`` to ``table`` (created from the frame's schema if absent)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if df.rdd.getNumPartitions() > max_connections:
        df = df.repartition(max_connections)
    df.write.mode("append").jdbc(url, table, properties=props)


def read_columns(spark: SparkSession, url: str, table: str, columns: list[str],
                 properties: dict[str, str] | None = None, split_on: str | None = None,
                 lower: str | None = None, upper: str | None = None, parts: int = 1) -> DataFrame:
    """Read ``columns`` of ``table``; with ``split_on`` and bounds, in ``parts`` ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_on and parts > 1:
        reader = (reader.option("partitionColumn", split_on).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", parts))
    return reader.load().select(*columns)


def export_price_history(prices: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append hourly prices with decimal(38,18) measures, as the history table holds them."""
    out = prices.select(
        "record_datetime", "name", "symbol",
        *[history_decimal(F.col(c)).alias(c) for c in ("price", "volume", "market_cap")],
        "source",
    )
    append_table(out, url, table, properties)
