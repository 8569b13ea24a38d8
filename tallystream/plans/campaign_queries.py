"""Queries for those who sell the ads: campaign reports and click-through rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators import campaigns
from tallystream.operators.blacklist import DEFAULT_THRESHOLD
from tallystream.plans.click_sql import accepted_cte
from tallystream.plans.inputs import ClickInputs
from tallystream.plans.realtime import replay_click_job
from tallystream.session import new_work_dir
from tallystream.sources import streams, tables, topics
from tallystream.streaming import click_job, impression_job


def campaign_daily_report(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Daily impressions, clicks, users and disputed clicks of every campaign, for invoices."""
    inputs = ClickInputs(spark, base_dir, threshold)
    return campaigns.campaign_report(
        inputs.accepted, inputs.replay.bans, inputs.table("ad_impressions"), inputs.table("ad_catalog")
    )


def ad_click_through(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Impressions and accepted clicks per minute, area and ad, both counted from streams."""
    settings = replay_click_job(spark, base_dir, threshold, quiet=True)
    job_dir = new_work_dir(spark, "impressions")
    reports = streams.impressions_from_files(spark, tables.table_path(base_dir, "ad_impressions"))
    impression_job.start_impression_count(reports, job_dir, available_now=True).awaitTermination()
    return campaigns.click_through(
        click_job.accepted_clicks(spark, settings), impression_job.read_impressions(spark, job_dir)
    )


def advertiser_feed(catalog: DataFrame, topic: str, servers: str | None = None, folder: str | None = None):
    """A ``click_sink`` of the click job that sends every accepted click to its advertiser.

    Messages are keyed by advertiser and name their source record.  A click that a late delivery
    withdraws is sent once more, marked as withdrawn.
    """

    def send(clicks: DataFrame, epoch: int) -> None:
        messages = topics.named_messages(campaigns.advertiser_lines(clicks, catalog))
        topics.send_named_messages(messages, topic, servers, folder)

    return send


def advertiser_click_feed(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD, topic: str = "adclick.by-advertiser"
) -> DataFrame:
    """Accepted clicks sent batch by batch to a topic that advertisers follow, one message each."""
    folder = new_work_dir(spark, "topics")
    feed = advertiser_feed(tables.load_table(spark, base_dir, "ad_catalog"), topic, folder=folder)
    replay_click_job(spark, base_dir, threshold, quiet=True, click_sink=feed)
    return topics.read_named_messages(spark, folder, topic)


# Reference SQL (DuckDB dialect) of these queries.

CAMPAIGN_DAILY_REPORT_SQL = f"""WITH {accepted_cte()},
things AS (
  SELECT dt, adid, userid, 0 AS impressions, 1 AS clicks,
         CAST(userid IN (SELECT userid FROM bans) AS INT) AS disputed
  FROM accepted
  UNION ALL
  SELECT strftime(minute_ts, '%Y-%m-%d'), adid, NULL, impressions, 0, 0 FROM ad_impressions)
SELECT dt, advertiser, campaign, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks, count(DISTINCT userid) AS users,
       CAST(sum(disputed) AS BIGINT) AS disputed
FROM things LEFT JOIN ad_catalog USING (adid) GROUP BY dt, advertiser, campaign"""

AD_CLICK_THROUGH_SQL = f"""WITH {accepted_cte()},
things AS (
  SELECT date_trunc('minute', to_timestamp(ts / 1000.0)) AS minute_ts, area, adid, 0 AS impressions, 1 AS clicks
  FROM accepted
  UNION ALL
  SELECT date_trunc('minute', minute_ts), area, adid, impressions, 0 FROM ad_impressions)
SELECT minute_ts, area, adid, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks,
       CASE WHEN sum(impressions) > 0 THEN sum(clicks) / sum(impressions) END AS ctr
FROM things GROUP BY ALL"""


ADVERTISER_CLICK_FEED_SQL = f"""WITH {accepted_cte()}
SELECT topic, kafka_partition, kafka_offset, advertiser AS key,
       CAST(ts AS VARCHAR) || ' ' || area || ' ' || city || ' ' || userid || ' ' || adid AS value
FROM accepted LEFT JOIN (SELECT DISTINCT adid, advertiser FROM ad_catalog) USING (adid)"""
