"""Landing a click topic into a table partitioned by arrival day, each record once.

Each micro-batch writes its own folder inside every day it has records of, so a retried one
replaces what it wrote before.  Records that an earlier micro-batch landed are left out by their
offsets (see ``offsets``), however late they are delivered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallystream.sources.tables import RECORD_KEY
from tallystream.streaming import epochs
from tallystream.streaming.offsets import CountedRecords

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrival_date", T.StringType()),
    ]
)


def start_landing(
    records: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    trigger_seconds: int = 60,
) -> StreamingQuery:
    """Start landing topic records (Kafka layout) under ``table_dir``."""
    counted = CountedRecords(records.sparkSession, f"{checkpoint_dir}/landed_offsets")
    counted.prepare()

    def handle(df: DataFrame, epoch: int) -> None:
        batch = df.dropDuplicates(RECORD_KEY).persist()
        day = F.date_format("arrival_ts", "yyyy-MM-dd")
        new = counted.new_records(batch, epoch).withColumn("arrival_date", day).withColumn(epochs.EPOCH, F.lit(epoch))
        (
            new.select(*LANDED_SCHEMA.fieldNames(), epochs.EPOCH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("arrival_date", epochs.EPOCH)
            .parquet(table_dir)
        )
        counted.add(batch, epoch)
        batch.unpersist()

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = (
        writer.trigger(availableNow=True)
        if available_now
        else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    )
    return writer.start()


def read_landed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed table, without the number of the micro-batch that landed a record."""
    return spark.read.schema(epochs.with_epoch(LANDED_SCHEMA)).parquet(table_dir).select(*LANDED_SCHEMA.fieldNames())

