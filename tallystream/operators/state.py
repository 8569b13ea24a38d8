"""Insert-only set tables, such as a blacklist that users are added to but never leave.

Additive counters that apply each batch once live in ``streaming.counter_job``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class InsertOnlyTable:
    """A one-column set table that only ever grows, such as a blacklist.

    Each insert writes its new keys as a new ``run=N`` folder; existing folders are never
    rewritten.  Keys already present (exact string match) are never written again, so
    repeating an insert leaves the set unchanged.
    """

    def __init__(self, spark: SparkSession, table_dir: str, key: str = "userid"):
        self.spark = spark
        self.table_dir = table_dir
        self.key = key
        self.schema = T.StructType(
            [T.StructField(key, T.StringType()), T.StructField("run", T.LongType())]
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.table_dir)

    def seed(self, rows: DataFrame) -> None:
        """Start the table from ``rows``; one that was started before stays as it is."""
        rows.select(self.key).distinct().write.mode("ignore").parquet(f"{self.table_dir}/run=0")

    def insert_missing(self, candidates: DataFrame) -> int:
        """Insert the candidate keys not yet present; returns the run number used."""
        current = self.read()
        run = int(current.agg(F.max("run")).first()[0] or 0) + 1
        new = candidates.select(self.key).distinct().join(current.select(self.key), self.key, "left_anti")
        # An earlier insert that added nothing has left an empty folder of this number.
        new.write.mode("append").parquet(f"{self.table_dir}/run={run}")
        return run

    def with_added_flag(self) -> DataFrame:
        """Every key once, with ``added`` true for keys inserted after the seed."""
        return self.read().select(self.key, (F.col("run") > 0).alias("added"))
