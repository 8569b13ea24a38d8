"""Streaming jobs: restarts, retried batches and repeated deliveries change nothing."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from tallystream.operators import words
from tallystream.operators.reports import add_to_stored
from tallystream.operators.state import InsertOnlyTable
from tallystream.sources import streams
from tallystream.sources.tables import CLICK_LOG_SCHEMA
from tallystream.streaming import counter_job, landing, queue_jobs

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="tallystream-test-")


def click_log(spark, rows):
    """Made-up topic records: (partition, offset, arrival second, line)."""
    data = [(p, o, at(s), None, v, "adclick.raw") for p, o, s, v in rows]
    return spark.createDataFrame(data, CLICK_LOG_SCHEMA)


def line(second: float, user: str, ad: str, area="N", city="A") -> str:
    ms = int(at(second).timestamp() * 1000) - 500
    return f"{ms} {area} {city} {user} {ad}"


def sample_clicks(spark):
    rows = []
    offset = 0
    for second, user, ad in [
        (1, "u1", "a1"), (1, "u1", "a1"), (2, "u2", "a1"), (4, "u1", "a1"),
        (5, "u3", "a2"), (7, "u1", "a2"), (8, "u2", "a1"), (10, "u2", "a1"),
        (11, "u9", "a1"), (13, "u2", "a2"), (14, "u1", "a1"), (16, "u3", "a2"),
    ]:
        rows.append((0, offset, second, line(second, user, ad)))
        offset += 1
    rows.append((0, 3, 4, line(4, "u1", "a1")))  # a repeated landing of offset 3
    rows.append((1, 0, 6, "not a click line"))
    return click_log(spark, rows)


def test_additive_counter_applies_a_batch_once(spark):
    counter = counter_job.area_counter(spark, scratch())
    stored = spark.createDataFrame([("d", "N", "A", "a1", 5)], "dt string, area string, city string, adid string, count long")
    counter.seed(stored)
    delta = spark.createDataFrame(
        [("d", "N", "A", "a1", 2), ("d", "", "N", "a1", 1)],
        "dt string, area string, city string, adid string, count long",
    )
    counter.apply(delta, 0)
    first = sorted(counter.totals().collect())
    counter.apply(delta, 0)  # a retry of the same batch
    assert sorted(counter.totals().collect()) == first
    counter.apply(delta, 1)
    totals = {(r.area, r.city): r["count"] for r in counter.totals().collect()}
    assert totals == {("N", "A"): 9, ("", "N"): 2}


def test_landing_lands_each_record_once_across_restarts(spark):
    work = scratch()
    log = sample_clicks(spark)
    log.where(F.col("kafka_offset") < 6).write.parquet(f"{work}/source/part-1")
    records = streams.click_records_from_files(spark, f"{work}/source/*")
    landing.start_landing(records, f"{work}/table", f"{work}/ckpt", available_now=True).awaitTermination()
    log.where(F.col("kafka_offset") >= 6).write.parquet(f"{work}/source/part-2")
    records = streams.click_records_from_files(spark, f"{work}/source/*")
    landing.start_landing(records, f"{work}/table", f"{work}/ckpt", available_now=True).awaitTermination()
    landed = landing.read_landed(spark, f"{work}/table")
    keys = [(r.topic, r.kafka_partition, r.kafka_offset) for r in landed.collect()]
    assert len(keys) == len(set(keys)) == log.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).count()
    assert {r.arrival_date for r in landed.collect()} == {"2026-03-02"}


def lines_frame(spark, rows):
    data = [(i, at(s), v) for i, (s, v) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id long, arrival_ts timestamp, value string")


def test_queue_running_total_carries_state_across_restarts(spark):
    work = scratch()
    data = [(d, at(4 * d + 0.5), v) for d, v in [(0, 2_000_000_001), (0, 5), (1, None), (2, 7), (3, 2_000_000_001)]]
    datasets = spark.createDataFrame(data, "dataset_id long, queued_ts timestamp, value int")
    datasets.where(F.col("dataset_id") < 2).write.parquet(f"{work}/queue/part-1")
    stream = streams.queued_datasets(spark, f"{work}/queue/*")
    queue_jobs.start_queue_running_total(stream, f"{work}/job", available_now=True).awaitTermination()
    datasets.where(F.col("dataset_id") >= 2).write.parquet(f"{work}/queue/part-2")
    stream = streams.queued_datasets(spark, f"{work}/queue/*")
    queue_jobs.start_queue_running_total(stream, f"{work}/job", available_now=True).awaitTermination()
    got = {r.batch_id: (r.running_total, r.n_values) for r in queue_jobs.read_queue_running_totals(spark, f"{work}/job").collect()}
    base = int(at(0).timestamp() * 1000) // 4000
    assert got == {
        base: (2_000_000_006, 2),
        base + 2: (2_000_000_013, 3),
        base + 3: (4_000_000_014, 4),
    }


def test_insert_only_blacklist_is_idempotent(spark):
    table = InsertOnlyTable(spark, f"{scratch()}/black_list")
    table.seed(spark.createDataFrame([("1",), (" 1",)], "userid string"))
    offenders = spark.createDataFrame([("1",), ("2",), ("2",), ("01",)], "userid string")
    table.insert_missing(offenders)
    first = sorted(table.with_added_flag().collect())
    table.insert_missing(offenders)
    assert sorted(table.with_added_flag().collect()) == first
    assert {r.userid: r.added for r in first} == {"1": False, " 1": False, "2": True, "01": True}


def test_late_deliveries_are_kept(spark):
    """Records and lines delivered days after newer ones still count."""
    newer = [(0, k, 90_000 + k, line(90_000 + k, f"u{k}", "a1")) for k in range(5)]
    older = [(1, k, k, line(k, f"u{k}", "a1")) for k in range(5)]
    folder, out = scratch() + "/topic", scratch()
    click_log(spark, newer).coalesce(1).write.parquet(folder)
    records = streams.parquet_stream(spark, folder, CLICK_LOG_SCHEMA, 1)
    for delivery in (None, older, older):
        if delivery:
            click_log(spark, delivery).coalesce(1).write.mode("append").parquet(folder)
        landing.start_landing(records, f"{out}/landed", f"{out}/state", available_now=True).awaitTermination()
    assert spark.read.parquet(f"{out}/landed").count() == len(newer) + len(older)
