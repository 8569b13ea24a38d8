"""Batch queries over the click log and the stored counters of a data folder.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected.  ``threshold`` is the daily per-user, per-ad click count
at which a user is banned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.clicks import batch_of
from tallystream.operators import audit, blacklist as bl, repair, reports
from tallystream.operators.parse import CLICK_COLUMNS
from tallystream.operators.state import InsertOnlyTable
from tallystream.plans.inputs import ClickInputs
from tallystream.session import materialize, new_work_dir
from tallystream.sources import topics
from tallystream.sources.tables import AREA_KEY, USER_KEY

DEFAULT_THRESHOLD = bl.DEFAULT_THRESHOLD


# --- parsing ---------------------------------------------------------------------------


def parsed_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed click per distinct valid record of the click log."""
    return ClickInputs(spark, base_dir).clicks.select(*CLICK_COLUMNS)


def repaired_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks recovered from lines that strict parsing rejects or misreads, to restate totals."""
    inputs = ClickInputs(spark, base_dir)
    return repair.repaired_clicks(inputs.log, inputs.cities, inputs.table("ad_catalog"))


def totals_restatement(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD, restated_dir: str | None = None
) -> DataFrame:
    """Daily area, city and ad totals as booked, and as they are once misread clicks are repaired.

    The restated ``area_city_ad_count``, ``user_ad_count`` and ``black_list`` are written to new
    folders below ``restated_dir`` (by default below the session's checkpoint folder), ready to
    replace the stored ones.  Repaired clicks can move bans, so the blacklist loop runs again.
    """
    inputs = ClickInputs(spark, base_dir, threshold)
    folder = restated_dir or new_work_dir(spark, "restated")
    corrected = materialize(repair.with_repairs(inputs.clicks, materialize(repaired_clicks(spark, base_dir), "repaired"), inputs.log), "corrected-clicks")
    outcome = bl.replay(corrected, inputs.listed, inputs.stored_users, threshold)
    accepted = materialize(outcome.accepted, "accepted-clicks")
    reports.add_to_stored(inputs.stored_areas, accepted, AREA_KEY).write.parquet(f"{folder}/area_city_ad_count")
    reports.add_to_stored(inputs.stored_users, accepted, USER_KEY).write.parquet(f"{folder}/user_ad_count")
    outcome.final_blacklist().write.parquet(f"{folder}/black_list")
    booked = reports.add_to_stored(inputs.stored_areas, inputs.accepted, AREA_KEY)
    return repair.restated_totals(booked, spark.read.parquet(f"{folder}/area_city_ad_count"))


def parse_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine table of the distinct records whose line cannot be parsed, with the reason."""
    return materialize(ClickInputs(spark, base_dir).rejects, "click-rejects")


# --- the blacklist feedback loop -------------------------------------------------------


def accepted_clicks(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Clicks that pass the blacklist as it stands at the start of their batch."""
    return ClickInputs(spark, base_dir, threshold).accepted.select(*CLICK_COLUMNS)


def final_blacklist(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """The blacklist after all batches, with the batch that banned each new user."""
    return ClickInputs(spark, base_dir, threshold).replay.final_blacklist()


def user_ad_daily_totals(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Stored daily user/ad totals after the stream: stored count plus accepted clicks."""
    inputs = ClickInputs(spark, base_dir, threshold)
    return reports.add_to_stored(inputs.stored_users, inputs.accepted, USER_KEY)


def area_city_ad_totals(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Stored daily area/city/ad totals after the stream, computed as one batch replay."""
    inputs = ClickInputs(spark, base_dir, threshold)
    return reports.add_to_stored(inputs.stored_areas, inputs.accepted, AREA_KEY)


def accepted_per_batch(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Accepted clicks in every 3-second batch between the first and last record, 0 if none.

    The batch range spans all distinct records, parsable or not.  Its two bounds are a
    single-row aggregate; the range itself is generated in parallel by ``spark.range``.
    """
    inputs = ClickInputs(spark, base_dir, threshold)
    bounds = inputs.log.agg(
        F.min(batch_of(F.col("arrival_ts"))).alias("lo"),
        F.max(batch_of(F.col("arrival_ts"))).alias("hi"),
    ).first()
    counts = reports.count_by(inputs.accepted, ["batch_id"], "accepted")
    if bounds["lo"] is None:
        return counts.limit(0)
    batches = spark.range(bounds["lo"], bounds["hi"] + 1).withColumnRenamed("id", "batch_id")
    return batches.join(counts, "batch_id", "left").select(
        "batch_id", F.coalesce(F.col("accepted"), F.lit(0)).cast("long").alias("accepted")
    )


def ban_timeline(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Each user banned during the stream: ban batch, triggering key, clicks removed later."""
    inputs = ClickInputs(spark, base_dir, threshold)
    replay = inputs.replay
    bans = replay.bans.join(bl.ban_triggers(replay.totals, replay.bans, threshold), "userid")
    later = (
        inputs.clicks.select("userid", "batch_id")
        .join(bans.select("userid", "ban_batch"), "userid")
        .where(F.col("batch_id") > F.col("ban_batch"))
        .groupBy("userid")
        .agg(F.count(F.lit(1)).alias("dropped_after"))
    )
    return bans.join(later, "userid", "left").select(
        "userid",
        "ban_batch",
        "trigger_dt",
        "trigger_adid",
        "trigger_total",
        F.coalesce(F.col("dropped_after"), F.lit(0)).cast("long").alias("dropped_after"),
    )


DEFAULT_SWEEP = (5, 10, 20, 30, 50, 100)


def blacklist_ban_latency(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Per user banned during the stream: time from the crossing click to the end of its batch."""
    inputs = ClickInputs(spark, base_dir, threshold)
    return bl.ban_latency(inputs.clicks, inputs.replay.totals, inputs.replay.bans, threshold)


def blacklist_threshold_sweep(
    spark: SparkSession, base_dir: str, thresholds: Sequence[int] = DEFAULT_SWEEP
) -> DataFrame:
    """Accepted clicks, drops and new bans of the feedback loop at several thresholds."""
    inputs = ClickInputs(spark, base_dir)
    return bl.threshold_sweep(inputs.clicks, inputs.listed, inputs.stored_users, thresholds)


def blacklist_dropped_clicks_by_ad(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Dropped clicks per (dt, adid), split into prelisted users and new bans."""
    dropped = ClickInputs(spark, base_dir, threshold).replay.dropped
    return dropped.groupBy("dt", "adid").agg(
        F.count(F.lit(1)).alias("dropped"),
        F.count(F.when(F.col("prelisted"), 1)).alias("by_prelisted"),
        F.count(F.when(~F.col("prelisted"), 1)).alias("by_new_bans"),
        F.countDistinct("userid").alias("users"),
    )


def daily_click_summary(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Per event day: parsed, accepted and dropped clicks, users, banned users and ads.

    Each click is tagged accepted or dropped by the same join that filters the blacklist,
    then counted per day, user and ad, so that distinct users and ads are found among counts.
    """
    inputs = ClickInputs(spark, base_dir, threshold)
    tagged = inputs.clicks.join(inputs.replay.status, "userid", "left").withColumn(
        "is_dropped",
        F.coalesce(
            F.col("prelisted") | (F.col("batch_id") > F.col("ban_batch")), F.lit(False)
        ),
    )
    counts = tagged.groupBy("dt", "userid", "adid", "is_dropped").agg(F.count(F.lit(1)).alias("n"))
    dropped = F.sum(F.when(F.col("is_dropped"), F.col("n")).otherwise(0))
    return counts.groupBy("dt").agg(
        F.sum("n").alias("clicks"),
        (F.sum("n") - dropped).alias("accepted"),
        dropped.alias("dropped"),
        F.countDistinct("userid").alias("users"),
        F.countDistinct(F.when(F.col("is_dropped"), F.col("userid"))).alias("banned_users"),
        F.countDistinct("adid").alias("ads"),
    )


def totals_retention(
    spark: SparkSession,
    base_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    days: int | None = 7,
    reference_day: str | None = None,
) -> DataFrame:
    """User/ad totals after the stream, keeping only days at or after R minus N days.

    ``days=None`` turns retention off.  R defaults to the latest event day among the
    accepted clicks (a single-row aggregate).
    """
    inputs = ClickInputs(spark, base_dir, threshold)
    totals = reports.add_to_stored(inputs.stored_users, inputs.accepted, USER_KEY)
    if days is None:
        return totals
    if reference_day is None:
        reference_day = inputs.accepted.agg(F.max("dt")).first()[0]
    if reference_day is None:
        return totals
    cutoff = F.date_format(F.date_sub(F.to_date(F.lit(reference_day)), int(days)), "yyyy-MM-dd")
    return totals.where(F.col("dt") >= cutoff)


# --- stored counters -------------------------------------------------------------------


def threshold_offenders(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Stored daily user/ad totals at or above the ban threshold."""
    stored = ClickInputs(spark, base_dir).stored_users
    return stored.where(F.col("count") >= threshold).select(*USER_KEY, "count")


def blacklist_with_offenders(
    spark: SparkSession,
    base_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    table_dir: str | None = None,
) -> DataFrame:
    """Insert every user with an offending stored total into a blacklist table, once.

    The table starts as a copy of the stored blacklist and is only ever appended to;
    ``added`` marks the inserted users.  Inserting again adds nothing.
    """
    inputs = ClickInputs(spark, base_dir)
    table = InsertOnlyTable(spark, table_dir or new_work_dir(spark, "black-list"))
    table.seed(inputs.listed)
    offenders = inputs.stored_users.where(F.col("count") >= threshold).select("userid")
    table.insert_missing(offenders)
    return table.with_added_flag()


def blacklist_consistency_check(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Users whose stored total reached the threshold but who are not on the blacklist."""
    inputs = ClickInputs(spark, base_dir)
    return (
        inputs.stored_users.where(F.col("count") >= threshold)
        .join(inputs.listed, "userid", "left_anti")
        .groupBy("userid")
        .agg(
            F.count(F.lit(1)).alias("offending_rows"),
            F.max("count").alias("max_count"),
            F.min("dt").alias("first_dt"),
        )
    )


def counter_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (dt, adid), stored clicks by user against stored clicks by area, where they differ."""
    inputs = ClickInputs(spark, base_dir)
    by_user = inputs.stored_users.select(
        "dt", "adid", F.col("count").alias("by_user"), F.lit(0).cast("long").alias("by_area")
    )
    by_area = inputs.stored_areas.select(
        "dt", "adid", F.lit(0).cast("long").alias("by_user"), F.col("count").alias("by_area")
    )
    return (
        by_user.unionByName(by_area)
        .groupBy("dt", "adid")
        .agg(F.sum("by_user").alias("by_user"), F.sum("by_area").alias("by_area"))
        .where(F.col("by_user") != F.col("by_area"))
        .select(
            "dt",
            "adid",
            F.col("by_user").cast("long"),
            F.col("by_area").cast("long"),
            (F.col("by_user") - F.col("by_area")).cast("long").alias("diff"),
        )
    )


def total_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (dt, userid, adid) seen in the clicks: its stored total (0 if none) and clicks."""
    inputs = ClickInputs(spark, base_dir)
    seen = reports.count_by(inputs.clicks, USER_KEY, "clicks")
    return seen.join(inputs.stored_users, USER_KEY, "left").select(
        *USER_KEY,
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("stored"),
        "clicks",
    )


def blacklist_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed clicks of users not on the stored blacklist (exact string match)."""
    inputs = ClickInputs(spark, base_dir)
    return inputs.clicks.join(inputs.listed, "userid", "left_anti").select(*CLICK_COLUMNS)


# --- counters and reports --------------------------------------------------------------


def daily_user_ad_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All parsed clicks per (dt, userid, adid), before any blacklist."""
    return reports.daily_user_ad_count(ClickInputs(spark, base_dir).clicks)


def daily_area_city_ad_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All parsed clicks per (dt, area, city, adid), before any blacklist."""
    return reports.daily_area_city_ad_count(ClickInputs(spark, base_dir).clicks)


def ad_minute_of_day_profile(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    return reports.minute_of_day_profile(ClickInputs(spark, base_dir, threshold).accepted)


def ad_hourly_counts(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    return reports.hourly_counts(ClickInputs(spark, base_dir, threshold).accepted)


def area_city_ad_rollup(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    return reports.area_city_ad_rollup(ClickInputs(spark, base_dir, threshold).accepted)


def user_daily_activity(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    return reports.user_daily_activity(ClickInputs(spark, base_dir, threshold).accepted)


def ad_reach_daily(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    return reports.ad_reach_daily(ClickInputs(spark, base_dir, threshold).accepted)


def approx_ad_reach_daily(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    return reports.approx_ad_reach_daily(ClickInputs(spark, base_dir, threshold).accepted)


def approx_heavy_hitter_ads(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    return reports.heavy_hitter_ads(ClickInputs(spark, base_dir, threshold).accepted)


def top_ads_per_area_daily(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    return reports.top_ads_per_area_daily(ClickInputs(spark, base_dir, threshold).accepted)


def late_click_day_corrections(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    return reports.late_day_corrections(ClickInputs(spark, base_dir, threshold).accepted)


def export_click_lines(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    return reports.export_lines(ClickInputs(spark, base_dir, threshold).accepted)


# --- feed audits -----------------------------------------------------------------------


def late_click_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.late_click_report(ClickInputs(spark, base_dir).clicks)


def approx_click_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.lag_quantiles(ClickInputs(spark, base_dir).clicks)


def repeated_click_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.repeated_payloads(ClickInputs(spark, base_dir).log)


def click_geo_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = ClickInputs(spark, base_dir)
    return audit.geo_mismatches(inputs.clicks, inputs.cities)


def offset_gap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.offset_gaps(ClickInputs(spark, base_dir).log)


def ingest_minute_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.ingest_minute_stats(ClickInputs(spark, base_dir).log)


def click_audit_sample(
    spark: SparkSession, base_dir: str, per_ten_thousand: int = 100
) -> DataFrame:
    return audit.audit_sample(ClickInputs(spark, base_dir).clicks, per_ten_thousand)


def city_share_vs_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = ClickInputs(spark, base_dir)
    return audit.city_share_vs_weight(inputs.clicks, inputs.cities)


def weighted_city_assignment(spark: SparkSession, base_dir: str, seed: str = "42") -> DataFrame:
    """Each distinct clicking user gets a city drawn by traffic weight, reproducibly."""
    inputs = ClickInputs(spark, base_dir)
    users = inputs.clicks.select("userid").distinct()
    return audit.weighted_assignment(users, inputs.cities, seed)


def publish_click_lines(
    spark: SparkSession,
    base_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    topic: str = "adclick.accepted",
    servers: str | None = None,
) -> DataFrame:
    """Publish accepted clicks as raw click lines, one keyless message each.

    With ``servers`` the lines go to that Kafka cluster and the published lines are
    returned as messages; without, they go to a topic-layout folder below the session's
    checkpoint folder and the returned rows are read back from it.
    """
    lines = reports.export_lines(ClickInputs(spark, base_dir, threshold).accepted)
    if servers:
        topics.publish_to_kafka(lines, servers, topic)
        return topics.as_messages(lines)
    folder = new_work_dir(spark, "topics")
    topics.publish_to_folder(lines, folder, topic)
    return topics.read_folder_topic(spark, folder, topic)


def user_sessions(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD, gap_minutes: int = 30
) -> DataFrame:
    """Accepted-click sessions of every user (event time, minute granularity, 30-minute gap)."""
    return reports.user_sessions(ClickInputs(spark, base_dir, threshold).accepted, gap_minutes)


def area_daily_trend(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Accepted clicks per area and event day, against the area's previous active day."""
    return reports.area_daily_trend(ClickInputs(spark, base_dir, threshold).accepted)
