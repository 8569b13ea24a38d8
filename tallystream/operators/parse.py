"""Turning raw click records into typed clicks, and quarantining the lines that fail.

A record is named by (topic, kafka_partition, kafka_offset).  Landing can repeat a
record as identical rows; those count once.  A producer retry resends the same line at
a new offset and is a separate record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.sources.tables import RECORD_KEY
from tallystream.functions.clicks import (
    BATCH_MS,
    batch_of,
    click_parts,
    day_label,
    epoch_millis_field,
    has_five_fields,
    minute_label,
)

CLICK_COLUMNS = [
    "topic",
    "kafka_partition",
    "kafka_offset",
    "arrival_ts",
    "batch_id",
    "ts",
    "dt",
    "hm",
    "area",
    "city",
    "userid",
    "adid",
]

REJECT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "arrival_ts", "value", "reason"]


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record (topic, kafka_partition, kafka_offset).

    Repeated landings of a record are identical rows.  Grouping on the three key columns
    only is cheaper than comparing whole rows, whose lines can be kilobytes long.
    """
    return log.dropDuplicates(RECORD_KEY)


def _worked_out_once(value: Column) -> Column:
    """``value`` as the only row of a generator.

    Filters and later columns then read the result, where Spark would otherwise copy the
    expression into each of them and split every line some ten times.
    """
    return F.explode(F.array(value))


def with_parse(log: DataFrame, interval_ms: int = BATCH_MS) -> DataFrame:
    """Adds the parse of ``value``: typed fields, ``reason`` (null when valid) and batch."""
    return (
        log.withColumn("_parts", _worked_out_once(click_parts(F.col("value"))))
        .withColumn("ts", _worked_out_once(epoch_millis_field(F.get(F.col("_parts"), 0))))
        .withColumn(
            "reason",
            F.when(F.col("value").isNull(), F.lit("null"))
            .when(~has_five_fields(F.col("_parts")), F.lit("fields"))
            .when(F.col("ts").isNull(), F.lit("timestamp")),
        )
        .withColumn("batch_id", batch_of(F.col("arrival_ts"), interval_ms))
    )


def annotated_records(log: DataFrame, interval_ms: int = BATCH_MS) -> DataFrame:
    """Every record with its raw columns, typed click fields and ``reason`` (null if valid).

    Lets a job parse once and split the result into clicks and quarantined records.
    """
    parts = F.col("_parts")
    return with_parse(log, interval_ms).select(
        "kafka_partition",
        "kafka_offset",
        "arrival_ts",
        "key",
        "value",
        "topic",
        "batch_id",
        "ts",
        day_label(F.col("ts")).alias("dt"),
        minute_label(F.col("ts")).alias("hm"),
        F.get(parts, 1).alias("area"),
        F.get(parts, 2).alias("city"),
        F.get(parts, 3).alias("userid"),
        F.get(parts, 4).alias("adid"),
        "reason",
    )


def _click_fields(log: DataFrame) -> DataFrame:
    """What the valid rows of ``log`` say; batches and labels follow from it (``_with_labels``)."""
    return with_parse(log).where(F.col("reason").isNull()).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "arrival_ts",
        "ts",
        F.get(F.col("_parts"), 1).alias("area"),
        F.get(F.col("_parts"), 2).alias("city"),
        F.get(F.col("_parts"), 3).alias("userid"),
        F.get(F.col("_parts"), 4).alias("adid"),
    ).where("userid IS NOT NULL")  # always true; joins by user would add it to some readers' plans only


def _with_labels(fields: DataFrame, interval_ms: int) -> DataFrame:
    labels = {
        "batch_id": batch_of(F.col("arrival_ts"), interval_ms),
        "dt": day_label(F.col("ts")),
        "hm": minute_label(F.col("ts")),
    }
    return fields.withColumns(labels).select(*CLICK_COLUMNS)


def parse_records(log: DataFrame, interval_ms: int = BATCH_MS) -> DataFrame:
    """Typed clicks of the valid rows of ``log``, without removing repeated landings."""
    return _with_labels(_click_fields(log), interval_ms)


def parse_clicks(log: DataFrame, interval_ms: int = BATCH_MS) -> DataFrame:
    """One typed click per distinct valid record.

    Lines are parsed where they are read, so the shuffle that removes repeated landings
    carries the short typed fields and never the raw lines, some of them kilobytes long.
    """
    return _with_labels(_click_fields(log).distinct(), interval_ms)


def reject_records(log: DataFrame) -> DataFrame:
    """Records whose line cannot be parsed, with the reason, repeated landings included."""
    return (
        with_parse(log)
        .where(F.col("reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def click_parse_rejects(log: DataFrame) -> DataFrame:
    """One row per distinct record that ``parse_clicks`` cannot turn into a click."""
    return reject_records(log).distinct()
