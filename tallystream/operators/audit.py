"""Health and audit checks of the click feed: lateness, copies, offsets, load and geography.

These read the raw landing or the parsed clicks and are all grouped aggregates or
equi-joins with a fixed, small dimension; none gathers a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.clicks import md5_bucket
from tallystream.operators.parse import distinct_records, with_parse
from tallystream.sources.tables import RECORD_KEY


def arrival_date(ts_col: str = "arrival_ts"):
    return F.date_format(F.col(ts_col), "yyyy-MM-dd")


def lag_ms():
    return F.unix_millis(F.col("arrival_ts")) - F.col("ts")


def late_click_report(clicks: DataFrame) -> DataFrame:
    """Per arrival day: clicks, clicks over 2 minutes / 1 hour late, on another day, ahead."""
    lag = lag_ms()
    day = arrival_date()

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return (
        clicks.withColumn("arrival_date", day)
        .withColumn("_lag", lag)
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            n(F.col("_lag") > 120000).alias("late_2m"),
            n(F.col("_lag") > 3600000).alias("late_1h"),
            n(F.col("dt") != F.col("arrival_date")).alias("other_day"),
            n(F.col("_lag") < 0).alias("ahead"),
        )
    )


def lag_quantiles(clicks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of delivery lag per arrival day.

    ``percentile_approx`` keeps a mergeable quantile summary per day; its rank error is
    at most 1/accuracy of the day's rows, and every reported value occurs in the data.
    """
    q = F.percentile_approx(lag_ms(), [0.5, 0.9, 0.99], accuracy)
    return (
        clicks.withColumn("arrival_date", arrival_date())
        .groupBy("arrival_date")
        .agg(q.alias("_q"))
        .select(
            "arrival_date",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def repeated_payloads(log: DataFrame) -> DataFrame:
    """Lines carried by two or more distinct records, such as producer retries."""
    return (
        distinct_records(log.select("topic", "kafka_partition", "kafka_offset", "arrival_ts", "value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


def geo_mismatches(clicks: DataFrame, cities: DataFrame) -> DataFrame:
    """Parsed (area, city) pairs that match no city of the dimension.

    Clicks are reduced to one row per pair before the comparison, so the dimension is
    joined with the distinct pairs only.
    """
    pairs = clicks.groupBy("area", "city").agg(F.count(F.lit(1)).alias("clicks"))
    known_pairs = cities.select(F.col("area"), F.col("city_name").alias("city")).distinct()
    names = cities.select(F.col("city_name").alias("city"), F.lit(True).alias("known_city")).distinct()
    areas = cities.select("area", F.lit(True).alias("known_area")).distinct()
    return (
        pairs.join(known_pairs, ["area", "city"], "left_anti")
        .join(names, "city", "left")
        .join(areas, "area", "left")
        .select(
            "area",
            "city",
            "clicks",
            F.coalesce(F.col("known_city"), F.lit(False)).alias("known_city"),
            F.coalesce(F.col("known_area"), F.lit(False)).alias("known_area"),
        )
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, range, missing offsets and repeated rows."""
    per_offset = log.groupBy("topic", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return (
        per_offset.groupBy("topic", "kafka_partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("kafka_offset").alias("min_offset"),
            F.max("kafka_offset").alias("max_offset"),
            F.sum("rows").alias("_rows"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .select(
            "topic",
            "kafka_partition",
            "records",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
            (F.col("_rows") - F.col("records")).cast("long").alias("extra_rows"),
            "first_arrival",
            "last_arrival",
        )
    )


def ingest_minute_stats(log: DataFrame) -> DataFrame:
    """Per arrival minute: distinct records, rejected records and UTF-8 payload bytes."""
    size = F.coalesce(F.octet_length(F.col("value")), F.lit(0)).cast("long")
    records = with_parse(log).select(*RECORD_KEY, "arrival_ts", "reason", size.alias("size")).distinct()
    return (
        records.withColumn("minute", F.date_trunc("minute", F.col("arrival_ts")))
        .groupBy("minute")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.col("reason")).alias("rejected"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("max_bytes"),
        )
    )


def audit_sample(clicks: DataFrame, per_ten_thousand: int = 100) -> DataFrame:
    """A reproducible sample: rows whose record hash falls below ``per_ten_thousand``."""
    name = F.concat_ws(
        ":",
        F.col("topic"),
        F.col("kafka_partition").cast("string"),
        F.col("kafka_offset").cast("string"),
    )
    return clicks.where(md5_bucket(name, 10000) < per_ten_thousand).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "arrival_ts",
        "ts",
        "dt",
        "area",
        "city",
        "userid",
        "adid",
    )


def city_share_vs_weight(clicks: DataFrame, cities: DataFrame) -> DataFrame:
    """Observed share of parsed clicks per city against its declared traffic weight.

    The dimension is small and fixed, so the clicks are reduced to (area, city) pairs
    and then joined to it; the weight total is a window over the dimension alone.
    """
    pairs = clicks.groupBy("area", "city").agg(F.count(F.lit(1)).alias("n"))
    dim = cities.select(
        "city_id", "city_name", "area", "weight", F.col("city_name").alias("city")
    )
    matched = dim.join(pairs, ["area", "city"], "left")
    everything = Window.partitionBy()
    clicks_col = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    total = F.sum(clicks_col).over(everything)
    weights = F.sum("weight").over(everything)
    return matched.select(
        "city_id",
        "city_name",
        "area",
        clicks_col.alias("clicks"),
        F.when(total > 0, clicks_col / total).otherwise(F.lit(0.0)).alias("observed_share"),
        (F.col("weight") / weights).cast("double").alias("expected_share"),
    )


def weighted_assignment(users: DataFrame, cities: DataFrame, seed: str = "42") -> DataFrame:
    """Each user gets a city with probability weight / total weight, reproducibly.

    Cities in ``city_id`` order own consecutive integer ranges of their weight; a user's
    slot is MD5(seed:userid) modulo the total.  The dimension is tiny and fixed, so it is
    broadcast and the range lookup is a comparison against its few rows.
    """
    by_id = Window.orderBy("city_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = cities.select(
        "city_id",
        "city_name",
        "area",
        (F.sum("weight").over(by_id) - F.col("weight")).alias("lo"),
        F.sum("weight").over(by_id).alias("hi"),
    )
    total_weight = cities.agg(F.sum("weight")).first()[0]
    if not total_weight:
        raise ValueError("the city dimension has no positive weight")
    slots = users.select(
        "userid",
        md5_bucket(F.concat(F.lit(seed), F.lit(":"), F.col("userid")), int(total_weight)).alias(
            "slot"
        ),
    )
    cond = (F.col("slot") >= F.col("lo")) & (F.col("slot") < F.col("hi"))
    # The city dimension is small and fixed (it does not grow with the clicks), so it is
    # broadcast and each user is compared with its few ranges.
    return slots.join(F.broadcast(ranges), cond, "inner").select(
        "userid", "city_id", "city_name", "area"
    )
