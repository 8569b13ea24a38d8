"""Publishing click lines as messages: to a Kafka topic, or to a topic-layout folder.

Each line becomes one message with no key.  The Kafka sink needs the Kafka connector on
the classpath; the folder form writes the same (key, value) rows as Parquet, which the
stream readers of this package can consume like a topic.

A stream may send a message again after a failure.  Messages of a stream therefore name the
record that they come from in their headers, and consumers keep one message per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.sources.tables import RECORD_KEY

MESSAGE_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)


def as_messages(lines: DataFrame, column: str = "line") -> DataFrame:
    """One keyless message per line; equal lines stay separate messages."""
    return lines.select(F.lit(None).cast("string").alias("key"), F.col(column).alias("value"))


def publish_to_kafka(lines: DataFrame, servers: str, topic: str, column: str = "line") -> None:
    """Send every line to ``topic`` as a message with no key."""
    (
        as_messages(lines, column)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_to_folder(lines: DataFrame, folder: str, topic: str, column: str = "line") -> None:
    """Append every line as a keyless message under ``folder/topic=<topic>``."""
    as_messages(lines, column).write.mode("append").parquet(f"{folder}/topic={topic}")


def read_folder_topic(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{folder}/topic={topic}")


NAMED_MESSAGE_SCHEMA = "key string, value string, headers array<struct<key: string, value: binary>>"


def named_messages(lines: DataFrame) -> DataFrame:
    """Messages of (``key``, ``line``) that name their source record, and say if it is withdrawn."""
    header = lambda name: F.struct(F.lit(name).alias("key"), F.encode(F.col(name).cast("string"), "UTF-8").alias("value"))
    return lines.select("key", F.col("line").alias("value"), F.array(*map(header, [*RECORD_KEY, "withdrawn"])).alias("headers"))


def send_named_messages(messages: DataFrame, topic: str, servers: str | None = None, folder: str | None = None) -> None:
    """Send messages to a topic of a Kafka cluster, or append them to ``folder/topic=<topic>``."""
    if servers:
        kafka = messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
        kafka.option("includeHeaders", "true").option("topic", topic).save()
    else:
        messages.write.mode("append").parquet(f"{folder}/topic={topic}")


def read_named_messages(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """One row per source record of a folder topic, without repeats and withdrawn records."""
    messages = spark.read.schema(NAMED_MESSAGE_SCHEMA).parquet(f"{folder}/topic={topic}")
    headers = F.map_from_entries("headers")
    text = {name: F.decode(headers[name], "UTF-8") for name in [*RECORD_KEY, "withdrawn"]}
    named = messages.select(
        text["topic"].alias("topic"),
        text["kafka_partition"].cast("int").alias("kafka_partition"),
        text["kafka_offset"].cast("long").alias("kafka_offset"),
        text["withdrawn"].cast("boolean").alias("withdrawn"),
        "key",
        "value",
    )
    once = named.groupBy(*RECORD_KEY).agg(F.max("withdrawn").alias("withdrawn"), F.min("key").alias("key"), F.min("value").alias("value"))
    return once.where("NOT withdrawn").drop("withdrawn")
