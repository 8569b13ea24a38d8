"""Impressions per minute, area and ad, counted as the ad servers' reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallystream.operators.campaigns import impressions_per_minute
from tallystream.streaming import epochs

IMPRESSION_SCHEMA = "minute_ts timestamp, area string, adid string, impressions long"


def start_impression_count(
    reports: DataFrame, job_dir: str, available_now: bool = False, trigger_seconds: int = 60
) -> StreamingQuery:
    """Store what each micro-batch of reports adds to a minute; a late report adds to its own."""
    spark = reports.sparkSession
    epochs.seed_table(spark.createDataFrame([], IMPRESSION_SCHEMA), f"{job_dir}/impressions")
    epochs.empty_commits(spark, job_dir)

    def handle(batch: DataFrame, epoch: int) -> None:
        epochs.write_epoch(impressions_per_minute(batch), f"{job_dir}/impressions", epoch)
        epochs.mark_committed(batch.sparkSession, job_dir, epoch)

    writer = reports.writeStream.foreachBatch(handle).option("checkpointLocation", f"{job_dir}/_checkpoint")
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()


def read_impressions(spark: SparkSession, job_dir: str) -> DataFrame:
    """The parts stored by all committed micro-batches; parts of one minute add up."""
    schema = spark.createDataFrame([], IMPRESSION_SCHEMA).schema
    return epochs.read_committed(spark, job_dir, f"{job_dir}/impressions", schema)
