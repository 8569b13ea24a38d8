"""Streaming sums over queued integer datasets, per 4-second batch and as a running total.

Datasets dropped into a queue folder are read as a stream; every dataset queued in the
same 4-second interval belongs to one batch.  Sums are 64-bit and skip null values.

Both jobs store what each micro-batch adds to a batch's sum.  Datasets of one interval may
reach the stream in several micro-batches, and late ones after newer intervals, so the sum
and the running total of a batch are taken over all of these parts when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallystream.functions.clicks import floor_div
from tallystream.streaming import epochs
from tallystream.streaming.sinks import print_batches

QUEUE_BATCH_MS = 4_000

SUM_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("n_values", T.LongType()),
    ]
)


def batch_sums(datasets: DataFrame, batch_ms: int = QUEUE_BATCH_MS) -> DataFrame:
    """Per queue batch: 64-bit sum and count of the non-null values."""
    return (
        datasets.withColumn("batch_id", floor_div(F.unix_millis(F.col("queued_ts")), batch_ms))
        .groupBy("batch_id")
        .agg(
            F.sum(F.col("value").cast("long")).alias("total"),
            F.count(F.col("value")).alias("n_values"),
        )
        .where(F.col("n_values") > 0)
    )


def running_sums(
    sums: DataFrame, order: str, columns: list[str], block: int = 21_600
) -> DataFrame:
    """Prefix sums of ``columns`` in ``order`` order, computed in parallel.

    Rows are grouped into blocks of ``block`` consecutive order values (a day of 4-second
    batches by default).  Block totals and their prefix are one row per block, and the
    running sums inside each block are a window partitioned by block, so no single task
    sees every row.  Output columns are named ``running_<column>``.
    """
    with_block = sums.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    totals = with_block.groupBy("_block").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_block", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in columns]
    )
    inside = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return with_block.join(offsets, "_block").select(
        order,
        *[(F.sum(c).over(inside) + F.col(f"_o_{c}")).alias(f"running_{c}") for c in columns],
    )


def _writer(frame: DataFrame, handle, checkpoint: str, available_now: bool, trigger_seconds: int):
    writer = frame.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_seconds} seconds")


def start_queue_sum(
    datasets: DataFrame,
    job_dir: str,
    available_now: bool = False,
    trigger_seconds: int = 4,
    quiet: bool = False,
) -> StreamingQuery:
    """Sum each 4-second batch of queued datasets and print the sum of every batch."""
    spark = datasets.sparkSession
    epochs.seed_table(spark.createDataFrame([], SUM_SCHEMA), f"{job_dir}/sums")
    epochs.empty_commits(spark, job_dir)

    def handle(df: DataFrame, epoch: int) -> None:
        epochs.write_epoch(batch_sums(df), f"{job_dir}/sums", epoch)
        epochs.mark_committed(df.sparkSession, job_dir, epoch)
        if not quiet:
            sums = epochs.read_epochs(df.sparkSession, f"{job_dir}/sums", SUM_SCHEMA, [epoch])
            print_batches(sums.select("batch_id", "total"), f"micro-batch {epoch}: queue sums")

    return _writer(datasets, handle, f"{job_dir}/_checkpoint", available_now, trigger_seconds).start()


def _stored_sums(spark: SparkSession, job_dir: str) -> DataFrame:
    """One row per batch: the committed parts of its sum, added up."""
    parts = epochs.read_committed(spark, job_dir, f"{job_dir}/sums", SUM_SCHEMA)
    return parts.groupBy("batch_id").agg(F.sum("total").alias("total"), F.sum("n_values").alias("n_values"))


def read_queue_sums(spark: SparkSession, job_dir: str) -> DataFrame:
    return _stored_sums(spark, job_dir).select("batch_id", "total")


def start_queue_running_total(
    datasets: DataFrame,
    job_dir: str,
    available_now: bool = False,
    trigger_seconds: int = 4,
) -> StreamingQuery:
    """Keep what ``read_queue_running_totals`` needs: the sums of every 4-second batch."""
    return start_queue_sum(datasets, job_dir, available_now, trigger_seconds, quiet=True)


def read_queue_running_totals(spark: SparkSession, job_dir: str) -> DataFrame:
    """Per batch, the total and number of all values queued up to its end."""
    return running_sums(_stored_sums(spark, job_dir), "batch_id", ["total", "n_values"]).select(
        "batch_id", "running_total", F.col("running_n_values").alias("n_values")
    )
