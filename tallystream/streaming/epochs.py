"""Tables written once per micro-batch, so that a retried batch replaces its own output.

``foreachBatch`` runs a batch at least once: after a failure Spark re-runs the last
batch with the same id and the same input.  Every table of a streaming job is therefore
a folder of ``epoch=N`` sub-folders.  Batch N overwrites only ``epoch=N`` and reads
state from earlier epochs, so a retry never counts twice.  After all of its writes,
batch N records a commit marker; readers of finished results keep only committed
epochs, which hides the partial output of a batch that failed between two writes and
was never retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
EPOCH = "epoch"
BASE_EPOCH = -1


def epoch_path(table_dir: str, epoch: int) -> str:
    return f"{table_dir}/{EPOCH}={epoch}"


def write_epoch(df: DataFrame, table_dir: str, epoch: int) -> None:
    """Replace the rows of ``epoch`` in the table with ``df``."""
    df.write.mode("overwrite").parquet(epoch_path(table_dir, epoch))


def with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])


def read_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All epochs of a table, with the ``epoch`` column."""
    return spark.read.schema(with_epoch(schema)).parquet(table_dir)


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that the optimizer knows to be empty, so that joins with it cost nothing."""
    return spark.range(1).where(F.lit(False)).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields))


def read_epochs(
    spark: SparkSession, table_dir: str, schema: T.StructType, wanted
) -> DataFrame:
    """Rows of exactly the ``wanted`` epochs, with the ``epoch`` column.

    The epoch folders are named directly, so the read lists only those folders however
    many epochs the table holds.  Every named folder must exist.
    """
    paths = [epoch_path(table_dir, e) for e in wanted]
    if not paths:
        return no_rows(spark, with_epoch(schema))
    return spark.read.schema(with_epoch(schema)).option("basePath", table_dir).parquet(*paths)


def read_before(
    spark: SparkSession, table_dir: str, schema: T.StructType, epoch: int
) -> DataFrame:
    """Rows of the base and of every epoch before ``epoch`` (the state a batch starts from).

    Spark starts batch N only after batch N-1 returned, so all earlier epochs are whole.
    """
    return read_table(spark, table_dir, schema).where(F.col(EPOCH) < epoch)


def mark_committed(spark: SparkSession, job_dir: str, epoch: int) -> None:
    marker = spark.createDataFrame([(int(epoch),)], "committed long")
    write_epoch(marker, f"{job_dir}/{COMMITS}", epoch)


def read_committed(
    spark: SparkSession, job_dir: str, table_dir: str, schema: T.StructType
) -> DataFrame:
    """The base and the committed epochs of a table, without the ``epoch`` column."""
    rows = read_table(spark, table_dir, schema)
    commits = read_table(
        spark, f"{job_dir}/{COMMITS}", T.StructType([T.StructField("committed", T.LongType())])
    ).select(F.col(EPOCH))
    kept = rows.where(F.col(EPOCH) == BASE_EPOCH).unionByName(
        rows.join(commits, EPOCH, "left_semi")
    )
    return kept.drop(EPOCH)


def seed_table(df: DataFrame, table_dir: str) -> None:
    """Write the starting rows of a table as its base epoch."""
    write_epoch(df, table_dir, BASE_EPOCH)


def empty_commits(spark: SparkSession, job_dir: str) -> None:
    """Create the commit folder so that readers work before the first batch ends."""
    seed_table(spark.createDataFrame([], "committed long"), f"{job_dir}/{COMMITS}")
