"""Impressions beside clicks: daily figures of campaigns, and click-through rates by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.clicks import floor_div
from tallystream.operators.reports import click_line
from tallystream.sources.tables import RECORD_KEY


def campaign_report(
    accepted: DataFrame, bans: DataFrame, impressions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Per day, advertiser and campaign: impressions, clicks, users reached and disputed clicks.

    Disputed clicks are accepted ones of users who were banned at some time, before or after
    the click.  Ads that the catalog lacks form a group without advertiser.  Clicks and
    reports are summed per ad before they meet the catalog, so a busy ad weighs no more than
    others there.
    """
    owners = catalog.select("adid", "advertiser", "campaign").dropDuplicates(["adid"])
    banned = bans.select("userid", F.lit(True).alias("banned"))
    campaign = ["dt", "advertiser", "campaign"]
    users = (
        accepted.groupBy("dt", "adid", "userid")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .join(owners, "adid", "left")
        .groupBy(*campaign, "userid")
        .agg(F.sum("clicks").alias("clicks"))
        .join(banned, "userid", "left")
    )
    none = F.lit(0).cast("long")
    by_click = users.groupBy(*campaign).agg(
        F.sum("clicks").alias("clicks"),
        F.count(F.lit(1)).alias("users"),
        F.sum(F.when(F.col("banned"), F.col("clicks")).otherwise(0)).alias("disputed"),
    )
    by_report = (
        impressions.groupBy(F.date_format("minute_ts", "yyyy-MM-dd").alias("dt"), "adid")
        .agg(F.sum("impressions").alias("impressions"))
        .join(owners, "adid", "left")
    )
    figures = ["impressions", "clicks", "users", "disputed"]
    both = by_click.select(*campaign, none.alias("impressions"), "clicks", "users", "disputed").unionByName(
        by_report.select(*campaign, "impressions", *(none.alias(name) for name in figures[1:]))
    )
    return both.groupBy(*campaign).agg(*(F.sum(name).alias(name) for name in figures))


def advertiser_lines(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Click lines with the advertiser of the ad as ``key``; ads that the catalog lacks have none.

    A negative ``n`` marks clicks that are ``withdrawn``.
    """
    owners = catalog.select("adid", F.col("advertiser").alias("key")).dropDuplicates(["adid"])
    owned = clicks.join(owners, "adid", "left")
    return owned.select(*RECORD_KEY, "key", click_line().alias("line"), (F.col("n") < 0).alias("withdrawn"))


def impressions_per_minute(reports: DataFrame) -> DataFrame:
    """Impressions per minute, area and ad."""
    minute = F.date_trunc("minute", "minute_ts").alias("minute_ts")
    return reports.groupBy(minute, "area", "adid").agg(F.sum("impressions").alias("impressions"))


def click_through(accepted: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per minute of the event, area and ad: impressions, accepted clicks and their ratio.

    ``impressions`` may hold several parts of a minute.  Without impressions there is no ratio.
    """
    minute = F.timestamp_seconds(floor_div(F.col("ts"), 60_000) * 60).alias("minute_ts")
    clicks = accepted.groupBy(minute, "area", "adid").agg(F.count(F.lit(1)).alias("clicks"))
    key, none = ["minute_ts", "area", "adid"], F.lit(0).cast("long")
    both = clicks.select(*key, none.alias("impressions"), "clicks").unionByName(
        impressions.select(*key, "impressions", none.alias("clicks"))
    )
    sums = both.groupBy(*key).agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    return sums.withColumn("ctr", F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")))
