"""Streaming sources: topic records, text lines and queued datasets, all with fixed schemas.

Production jobs read a Kafka topic or a socket; the same jobs replay landed tables by
reading a folder (or one file) of Parquet with the same column layout.  Every reader
declares its schema, so nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.sources.tables import (
    AD_IMPRESSIONS_SCHEMA,
    CLICK_LOG_SCHEMA,
    QUEUED_NUMBERS_SCHEMA,
    WORD_LINES_SCHEMA,
)


def stream_path(path: str) -> str:
    """A pattern that matches exactly ``path``, which a file stream takes for a file or a folder.

    Without a pattern a stream accepts folders only.  Patterns stay as they are.
    """
    path = path.rstrip("/")
    return path if set(path) & set("*?[{") else f"{path[:-1]}[{path[-1]}]"


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files landing under ``path`` as a stream, oldest first, with a declared schema."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def click_records_from_files(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed topic records (Kafka column layout) as a stream."""
    return parquet_stream(spark, path, CLICK_LOG_SCHEMA, max_files_per_trigger)


def click_records_from_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    group_id: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Records of a Kafka topic, renamed to the landing layout.

    Consumed offsets are kept in the query checkpoint rather than committed to the
    consumer group, so a restart resumes exactly where the last committed batch ended.
    The broker append time is the arrival time.  Needs the Kafka connector on the
    classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic"),
    )


def impressions_from_files(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed impression reports of the ad servers as a stream."""
    return parquet_stream(spark, path, AD_IMPRESSIONS_SCHEMA, max_files_per_trigger)


def lines_from_files(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed text lines (line_id, arrival_ts, value) as a stream."""
    return parquet_stream(spark, path, WORD_LINES_SCHEMA, max_files_per_trigger)


def lines_from_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket, stamped with their receive time.

    A socket cannot be replayed after a failure; use it for demonstrations only.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .option("includeTimestamp", "true")
        .load()
        .select(
            F.lit(None).cast("long").alias("line_id"),
            F.col("timestamp").alias("arrival_ts"),
            F.col("value"),
        )
    )


def queued_datasets(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Integer datasets dropped into a queue folder, one file or more per dataset.

    Without a file limit each trigger takes everything queued so far as one batch.
    """
    return parquet_stream(spark, path, QUEUED_NUMBERS_SCHEMA, max_files_per_trigger)
