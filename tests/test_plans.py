"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from tallystream.plans import click_queries as cq
from tallystream.session import prepare_session

from conftest import data_dir


def plan_text(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_click_log_scan_reads_only_needed_columns(spark, capsys):
    plan = plan_text(cq.daily_user_ad_count(spark, data_dir("sf0.001")), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    log_scans = [s for s in schemas if "kafka_offset" in s]
    assert log_scans and all("key:" not in s for s in log_scans)


def test_running_totals_read_pre_aggregated_rows(spark, capsys):
    plan = plan_text(cq.accepted_clicks(spark, data_dir("sf0.001")), capsys)
    lines = plan.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [sum(n" in line)
    below = "\n".join(lines[window:])
    assert "HashAggregate(keys=[dt" in below and "batch_id" in below


def test_larger_inputs_make_more_tasks_not_larger_ones(spark, tmp_path):
    rows = spark.range(3_000_000).selectExpr("id", "uuid() AS text")
    prepare_session(spark)
    spread = rows.repartition("id")
    spread.write.parquet(str(tmp_path / "spread"))
    files = len(list((tmp_path / "spread").glob("*.parquet")))
    assert files > int(spark.conf.get("spark.sql.shuffle.partitions"))
