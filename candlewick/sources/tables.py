"""Landed Parquet tables, one ``<name>.parquet`` per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas as S

# The landed tables this pipeline reads, with their Spark schemas.
TABLE_SCHEMAS = {
    "listing_responses": S.RESPONSE_DDL,
    "candle_responses": S.RESPONSE_DDL,
    "topic_messages": S.TOPIC_MESSAGE_DDL,
    "raw_ticks": S.RAW_TICK_DDL + ", batch_id string",
    "raw_candles": S.RAW_CANDLE_DDL + ", batch_id string",
    "poll_log": S.POLL_LOG_DDL,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry JSON text that jobs parse: CPU-heavy per row.
JSON_TABLES = {"listing_responses", "candle_responses", "topic_messages"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema, so scans prune columns and
    push filters down to Parquet.

    A JSON-carrying table that lies in a single split is spread over all cores first,
    since parsing dominates its cost; any other is read as it lies."""
    df = spark.read.schema(S.struct_type(TABLE_SCHEMAS[name])).parquet(table_path(data_dir, name))
    if name in JSON_TABLES:
        if df.rdd.getNumPartitions() == 1:
            df = df.repartition(spark.sparkContext.defaultParallelism)
    return df


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are; a single landed file as a
    glob naming just that file (file streams list folders or patterns, not files)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + f"[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of new files, with its declared schema."""
    reader = spark.readStream.schema(S.struct_type(TABLE_SCHEMAS[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, table_path(data_dir, name)))
