"""Additive counters updated batch by batch: insert new keys, add to existing ones.

The counter table is a base (the stored totals) plus one delta folder per applied batch.
Applying batch N overwrites only delta N, so applying it again, as a retry does, leaves
the table unchanged; the current totals are the base plus all committed deltas summed
per key.  ``start_area_counter`` keeps daily area/city/ad totals of every parsed click
this way, one delta per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallystream.operators.parse import parse_records
from tallystream.sources.tables import AREA_CITY_AD_COUNT_SCHEMA, AREA_KEY, RECORD_KEY
from tallystream.streaming import epochs
from tallystream.streaming.offsets import CountedRecords


class AdditiveCounter:
    """A keyed counter table in ``job_dir`` that applies each batch at most once."""

    def __init__(self, spark: SparkSession, job_dir: str, keys: list[str], schema: T.StructType):
        self.spark = spark
        self.job_dir = job_dir
        self.keys = keys
        self.schema = schema

    @property
    def table_dir(self) -> str:
        return f"{self.job_dir}/counts"

    def seed(self, stored: DataFrame) -> None:
        epochs.seed_table(stored.select(*self.keys, "count"), self.table_dir)
        epochs.empty_commits(self.spark, self.job_dir)

    def apply(self, delta: DataFrame, batch_id: int) -> None:
        """Add ``delta`` (keys and ``count``) as batch ``batch_id``; idempotent per batch."""
        summed = delta.groupBy(*self.keys).agg(F.sum("count").cast("long").alias("count"))
        epochs.write_epoch(summed, self.table_dir, batch_id)
        epochs.mark_committed(self.spark, self.job_dir, batch_id)

    def totals(self) -> DataFrame:
        rows = epochs.read_committed(self.spark, self.job_dir, self.table_dir, self.schema)
        return rows.groupBy(*self.keys).agg(F.sum("count").cast("long").alias("count"))


def area_counter(spark: SparkSession, job_dir: str) -> AdditiveCounter:
    return AdditiveCounter(spark, job_dir, AREA_KEY, AREA_CITY_AD_COUNT_SCHEMA)


def start_area_counter(
    records: DataFrame,
    counter: AdditiveCounter,
    available_now: bool = False,
    trigger_seconds: int = 3,
) -> StreamingQuery:
    """Count every parsed click of a topic stream into the area/city/ad counter, each record once."""
    counted = CountedRecords(counter.spark, f"{counter.job_dir}/counted_offsets")
    counted.prepare()

    def handle(df: DataFrame, epoch: int) -> None:
        batch = df.dropDuplicates(RECORD_KEY).persist()
        clicks = parse_records(counted.new_records(batch, epoch))
        counted.add(batch, epoch)
        counter.apply(clicks.groupBy(*AREA_KEY).agg(F.count(F.lit(1)).alias("count")), epoch)
        batch.unpersist()

    writer = records.writeStream.foreachBatch(handle).option(
        "checkpointLocation", f"{counter.job_dir}/_checkpoint"
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
