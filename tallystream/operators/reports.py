"""Aggregate reports over clicks: daily counters, reach, rollups, rankings and profiles.

Every report is a grouped aggregate with partial (map-side) aggregation, so a shuffle
carries at most one row per group and task.  Inputs are parsed or accepted clicks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.sources.tables import AREA_KEY, USER_KEY



def count_by(clicks: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Number of clicks per key, as a 64-bit count."""
    return clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def add_to_stored(stored: DataFrame, clicks: DataFrame, keys: list[str]) -> DataFrame:
    """Stored totals plus the clicks of each key; keys only on one side are kept."""
    delta = count_by(clicks, keys)
    return (
        stored.select(*keys, "count")
        .unionByName(delta)
        .groupBy(*keys)
        .agg(F.sum("count").cast("long").alias("count"))
    )


def daily_user_ad_count(clicks: DataFrame) -> DataFrame:
    return count_by(clicks, USER_KEY)


def daily_area_city_ad_count(clicks: DataFrame) -> DataFrame:
    return count_by(clicks, AREA_KEY)


def sorted_series(hm: Column, count: Column) -> Column:
    """Aggregate expression: ``hm=count`` pairs joined by ',' in ascending ``hm`` order."""
    pairs = F.sort_array(F.collect_list(F.struct(hm.alias("hm"), count.alias("count"))))
    return F.array_join(
        F.transform(pairs, lambda p: F.concat(p["hm"], F.lit("="), p["count"].cast("string"))),
        ",",
    )


def minute_of_day_profile(accepted: DataFrame) -> DataFrame:
    """Per ad: its clicks by minute label over all days as one sorted series, and the total.

    Counts are first reduced to (adid, hm) rows, at most 1,440 per ad, before the series
    is collected, so no ad's raw clicks are gathered in one place.
    """
    per_minute = count_by(accepted, ["adid", "hm"])
    return per_minute.groupBy("adid").agg(
        sorted_series(F.col("hm"), F.col("count")).alias("series"),
        F.sum("count").cast("long").alias("total"),
    )


def hourly_counts(accepted: DataFrame) -> DataFrame:
    """Clicks and distinct users per ad and UTC event hour.

    Reduced to (adid, hour, userid) first, so a hot ad contributes one row per user.
    """
    hour = F.date_trunc("hour", F.timestamp_millis(F.col("ts")))
    per_user = count_by(accepted.withColumn("hour", hour), ["adid", "hour", "userid"])
    return per_user.groupBy("adid", "hour").agg(
        F.sum("count").cast("long").alias("clicks"), F.count(F.lit(1)).alias("users")
    )


def area_city_ad_rollup(accepted: DataFrame) -> DataFrame:
    """Daily clicks per (area, city, adid) with city, area and day subtotals.

    One ``rollup`` computes all four levels from a single partial aggregation; the
    grouping id names the level, so an empty area stays a real value.
    """
    gid = F.col("_gid")  # grouping bits, high to low: dt, area, city, adid
    level = (
        F.when(gid == 0, "ad").when(gid == 1, "city").when(gid == 3, "area").when(gid == 7, "day")
    )
    return (
        accepted.rollup("dt", "area", "city", "adid")
        .agg(F.count(F.lit(1)).alias("clicks"), F.grouping_id().alias("_gid"))
        .where(gid != 15)
        .select("dt", level.alias("level"), "area", "city", "adid", "clicks")
    )


def user_daily_activity(accepted: DataFrame) -> DataFrame:
    """Per (dt, userid): clicks, distinct ads and the largest count on one ad."""
    per_ad = count_by(accepted, ["dt", "userid", "adid"])
    return per_ad.groupBy("dt", "userid").agg(
        F.sum("count").cast("long").alias("clicks"),
        F.count(F.lit(1)).alias("ads"),
        F.max("count").alias("max_per_ad"),
    )


def ad_reach_daily(accepted: DataFrame) -> DataFrame:
    """Per (dt, adid): clicks and the exact number of distinct users.

    Reduced to (dt, adid, userid) first, so a hot ad contributes one row per user.
    """
    per_user = count_by(accepted, ["dt", "adid", "userid"])
    return per_user.groupBy("dt", "adid").agg(
        F.sum("count").cast("long").alias("clicks"), F.count(F.lit(1)).alias("users")
    )


def approx_ad_reach_daily(accepted: DataFrame, log_entries: int = 14) -> DataFrame:
    """Per (dt, adid): estimate of distinct users from a theta sketch.

    A sketch keeps up to 2^``log_entries`` hashes.  Below that it is exact, above it the
    relative standard deviation is under 1 %.  The prefix keeps empty user ids, which a
    sketch would skip.
    """
    sketch = F.theta_sketch_agg(F.concat(F.lit("u"), F.col("userid")), log_entries)
    return accepted.groupBy("dt", "adid").agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("users_estimate")
    )


def top_ads_per_area_daily(accepted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked ads per (dt, area); ties go to the smaller adid.

    ``row_number`` with a ``<= k`` filter lets Spark apply a per-partition group limit
    before the window shuffle, so only k rows per group and task travel.
    """
    per_ad = count_by(accepted, ["dt", "area", "adid"], "clicks")
    order = Window.partitionBy("dt", "area").orderBy(F.col("clicks").desc(), F.col("adid"))
    return (
        per_ad.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("dt", "area", "rank", "adid", "clicks")
    )


def heavy_hitter_ads(accepted: DataFrame, share: float = 0.01) -> DataFrame:
    """Per day, ads with at least ``share`` of the day's clicks.

    Counts per (dt, adid) come from one pass with map-side partial aggregation, which is
    exact; the day totals are the sums of those counts.
    """
    per_ad = count_by(accepted, ["dt", "adid"], "clicks")
    return (
        per_ad.withColumn("n", F.sum("clicks").over(Window.partitionBy("dt")))
        .where(F.col("clicks") >= F.lit(share) * F.col("n"))
        .select("dt", "adid", F.col("clicks").cast("double").alias("clicks_estimate"))
    )


def late_day_corrections(accepted: DataFrame) -> DataFrame:
    """Accepted clicks whose event day had ended before they arrived, per (dt, adid)."""
    arrival_day = F.date_format(F.col("arrival_ts"), "yyyy-MM-dd")
    return (
        accepted.where(F.col("dt") < arrival_day)
        .groupBy("dt", "adid")
        .agg(F.count(F.lit(1)).alias("clicks"), F.max("arrival_ts").alias("last_arrival"))
    )


def click_line() -> Column:
    """A click rendered back as ``ts area city userid adid``."""
    return F.concat_ws(" ", F.col("ts").cast("string"), "area", "city", "userid", "adid")


def export_lines(accepted: DataFrame) -> DataFrame:
    """Accepted clicks rendered back as lines."""
    return accepted.select("topic", "kafka_partition", "kafka_offset", click_line().alias("line"))


def user_sessions(accepted: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user, click sessions: runs of active minutes with no gap above ``gap_minutes``.

    Clicks are first reduced to one row per (user, minute of event time), so a crawler's
    session scan handles at most one row per minute of the span however many clicks it
    sends.  A new session starts when a user's next active minute lies more than
    ``gap_minutes`` minutes after the previous one.
    """
    per_minute = accepted.groupBy("userid", F.floor(F.col("ts") / 60000).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    in_time = Window.partitionBy("userid").orderBy("minute")
    starts = per_minute.withColumn(
        "new_session",
        F.when(
            F.lag("minute").over(in_time).isNull()
            | (F.col("minute") - F.lag("minute").over(in_time) > gap_minutes),
            1,
        ).otherwise(0),
    ).withColumn("session", F.sum("new_session").over(in_time))
    return (
        starts.groupBy("userid", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n").cast("long").alias("clicks"),
            F.count(F.lit(1)).alias("active_minutes"),
        )
        .select(
            "userid",
            F.timestamp_millis("first_ts").alias("session_start"),
            F.timestamp_millis("last_ts").alias("session_end"),
            "clicks",
            "active_minutes",
        )
    )


def area_daily_trend(accepted: DataFrame) -> DataFrame:
    """Per area and event day: accepted clicks, the area's previous active day and change.

    Clicks are reduced to one row per (area, dt) before the window, so the per-area
    ordering handles days, not clicks, however few areas there are.
    """
    per_day = count_by(accepted, ["area", "dt"], "clicks")
    by_day = Window.partitionBy("area").orderBy("dt")
    return per_day.select(
        "area",
        "dt",
        "clicks",
        F.lag("dt").over(by_day).alias("previous_dt"),
        F.lag("clicks").over(by_day).alias("previous_clicks"),
        (F.col("clicks") - F.lag("clicks").over(by_day)).alias("change"),
    )
