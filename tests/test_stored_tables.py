"""Stored tables keep what jobs change in them, and queued batches add up in any order of arrival."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tallystream.operators import models
from tallystream.operators.state import InsertOnlyTable
from tallystream.plans import click_queries as cq
from tallystream.plans.inputs import ClickInputs
from tallystream.session import new_work_dir
from tallystream.sources import streams
from tallystream.streaming import queue_jobs

from conftest import data_dir


def test_inserting_four_times_adds_each_user_once(spark):
    table_dir = new_work_dir(spark, "black-list-test")
    results = [sorted(map(tuple, cq.blacklist_with_offenders(spark, data_dir("sf0.001"), 1, table_dir).collect())) for _ in range(4)]
    assert results[0] == results[1] == results[2] == results[3]
    assert any(added for _, added in results[0])


def test_insert_after_one_that_added_nothing(spark):
    table = InsertOnlyTable(spark, new_work_dir(spark, "set"))
    frame = lambda *users: spark.createDataFrame([(u,) for u in users], "userid string")
    table.seed(frame("a"))
    for users in (["a"], ["a"], ["b"], ["b"], ["c", "a"]):
        table.insert_missing(frame(*users))
    assert sorted(r.userid for r in table.read().collect()) == ["a", "b", "c"]


def test_running_total_with_split_interval_and_late_dataset(spark):
    work = new_work_dir(spark, "queue-test")
    at = lambda second: datetime(2026, 3, 2, 10, 0, second, tzinfo=timezone.utc)
    deliveries = [[(1, at(0), 5)], [(3, at(9), 7), (4, at(9), None)], [(2, at(1), 6)], [(5, at(5), 100)]]
    expected = [11, 111, 118]
    for number, rows in enumerate(deliveries):
        frame = spark.createDataFrame(rows, "dataset_id long, queued_ts timestamp, value int")
        frame.coalesce(1).write.mode("append").parquet(f"{work}/queue")
        source = streams.queued_datasets(spark, f"{work}/queue")
        queue_jobs.start_queue_running_total(source, f"{work}/job", available_now=True).awaitTermination()
    rows = queue_jobs.read_queue_running_totals(spark, f"{work}/job").orderBy("batch_id").collect()
    assert [r.running_total for r in rows] == expected


def test_every_batch_of_a_replay_is_printed(spark, capsys):
    work = new_work_dir(spark, "print-test")
    rows = [(k, datetime(2026, 3, 2, 10, 0, 4 * k, tzinfo=timezone.utc), k) for k in range(3)]
    spark.createDataFrame(rows, "dataset_id long, queued_ts timestamp, value int").write.parquet(f"{work}/queue")
    source = streams.queued_datasets(spark, f"{work}/queue")
    queue_jobs.start_queue_sum(source, f"{work}/job", available_now=True).awaitTermination()
    assert sum(line.startswith("batch ") for line in capsys.readouterr().out.splitlines()) == 3


def test_reach_estimate_stays_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = cq.ad_reach_daily(spark, base).select("dt", "adid", "users")
    both = cq.approx_ad_reach_daily(spark, base).join(exact, ["dt", "adid"], "full")
    wrong = ~F.coalesce(F.abs(F.col("users_estimate") - F.col("users")) <= 0.05 * F.col("users"), F.lit(False))
    assert both.where(wrong).count() == 0


def test_idle_ads_have_a_forecast(spark):
    day = 86_400_000
    clicks = [("busy", day * k + n) for k in range(100, 112) for n in range(k % 3 + 1)] + [("idle", day)]
    accepted = spark.createDataFrame(clicks, "adid string, ts long").withColumn("arrival_ts", F.timestamp_millis("ts"))
    found = {row.adid: row for row in models.next_day_forecast(accepted).collect()}
    assert set(found) == {"busy", "idle"}
    assert found["idle"].last_day_clicks == 0 and found["idle"].forecast_clicks < found["busy"].forecast_clicks


def test_forecast_beats_the_average_of_all_ads(spark):
    accepted = ClickInputs(spark, data_dir("sf0.01")).accepted
    forecast = models.next_day_forecast(accepted)
    assert forecast.select("forecast_from").distinct().count() == 1
    assert forecast.count() == accepted.select("adid").distinct().count()
    known = forecast.where("last_day_forecast IS NOT NULL")
    mean = known.agg(F.avg("last_day_clicks")).first()[0]
    error = known.agg(
        F.avg(F.pow(F.col("last_day_forecast") - F.col("last_day_clicks"), 2)).alias("model"),
        F.avg(F.pow(F.col("last_day_clicks") - F.lit(mean), 2)).alias("average"),
    ).first()
    assert error.model < 0.5 * error.average
