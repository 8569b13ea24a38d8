"""Click-line parsing edge cases, the export round trip, trends, and approximate bounds."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tallystream.operators import reports
from tallystream.operators.parse import click_parse_rejects, parse_clicks
from tallystream.plans import click_queries as cq
from tallystream.plans.inputs import ClickInputs
from tallystream.sources.tables import CLICK_LOG_SCHEMA

from conftest import data_dir, duck

ARRIVAL = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def records(spark, values):
    rows = [(0, i, ARRIVAL, None, v, "t") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, CLICK_LOG_SCHEMA)


def test_click_lines_parse_like_the_line_format(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    values = [
        "1704067200000 华北 北京 1 2",
        "1704067200000 华北 北京 1 2 extra",
        "1704067200000  华北 北京 1 2",
        "1704067200000 华北 北京 1 ",
        "x 华北 北京 1 2",
        None,
        "",
        "1704067200000\t华北\t北京\t1\t2",
        "+1704067200000 N C u a",
        "１７０４０６７２０００００ N C u a",
        "-62135596800001 N C u a",
        "99999999999999999999 N C u a",
        "1.7e12 N C u a",
        "1704067200000 N C u  x",
        "1704067200000 N C u a   ",
    ]
    parsed = {r.kafka_offset: r for r in parse_clicks(records(spark, values)).collect()}
    rejected = {r.kafka_offset: r.reason for r in click_parse_rejects(records(spark, values)).collect()}
    assert set(parsed) | set(rejected) == set(range(len(values)))
    assert not set(parsed) & set(rejected)
    first = parsed[0]
    assert (first.userid, first.adid, first.dt, first.hm) == ("1", "2", "2024-01-01", "00:00")
    assert parsed[1].adid == "2"
    assert (parsed[2].area, parsed[2].city, parsed[2].userid, parsed[2].adid) == ("", "华北", "北京", "1")
    assert rejected[3] == "fields"
    assert rejected[4] == "timestamp"
    assert rejected[5] == "null"
    assert rejected[6] == "fields"
    assert rejected[7] == "fields"
    assert parsed[8].ts == 1704067200000
    assert parsed[9].ts == 1704067200000  # full-width digits are decimal digits
    assert rejected[10] == "timestamp"
    assert rejected[11] == "timestamp"
    assert rejected[12] == "timestamp"
    assert (parsed[13].userid, parsed[13].adid) == ("u", "")
    assert parsed[14].adid == "a"


def test_export_then_parse_gives_the_click_back(spark):
    base = data_dir("odd")
    accepted = cq.accepted_clicks(spark, base)
    lines = reports.export_lines(accepted)
    reparsed = parse_clicks(
        lines.select(
            "topic", "kafka_partition", "kafka_offset",
            F.current_timestamp().alias("arrival_ts"), F.lit(None).cast("string").alias("key"),
            F.col("line").alias("value"),
        )
    )
    cols = ["topic", "kafka_partition", "kafka_offset", "ts", "area", "city", "userid", "adid"]
    lawful = accepted.where(
        (F.col("adid") != "")
        & ~F.col("area").contains(" ") & ~F.col("city").contains(" ")
        & ~F.col("userid").contains(" ") & ~F.col("adid").contains(" ")
    )
    assert sorted(lawful.select(cols).collect()) == sorted(
        reparsed.join(lawful.select("topic", "kafka_partition", "kafka_offset"),
                      ["topic", "kafka_partition", "kafka_offset"], "left_semi").select(cols).collect()
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_queries_stay_within_their_bounds(spark, folder):
    base = data_dir(folder)
    exact = {(r.dt, r.adid): r for r in cq.ad_reach_daily(spark, base).collect()}
    approx = {(r.dt, r.adid): r.users_estimate for r in cq.approx_ad_reach_daily(spark, base).collect()}
    assert set(approx) == set(exact)
    for key, estimate in approx.items():
        assert abs(estimate - exact[key].users) <= 0.05 * exact[key].users

    per_day = {}
    for (day, ad), r in exact.items():
        per_day.setdefault(day, {})[ad] = r.clicks
    hitters = {(r.dt, r.adid): r.clicks_estimate for r in cq.approx_heavy_hitter_ads(spark, base).collect()}
    for day, ads in per_day.items():
        n = sum(ads.values())
        for ad, c in ads.items():
            if c >= 0.01 * n:
                assert (day, ad) in hitters
            if c < 0.005 * n:
                assert (day, ad) not in hitters
            if (day, ad) in hitters:
                assert abs(hitters[(day, ad)] - c) <= 0.001 * n

    con = duck(base)
    from tallystream.plans.click_sql import CLICKS_CTE

    lags = con.execute(
        f"WITH {CLICKS_CTE} SELECT strftime(epoch_ms(epoch_us(arrival_ts) // 1000), '%Y-%m-%d') AS d,"
        " epoch_us(arrival_ts) // 1000 - ts AS lag FROM clicks"
    ).fetchall()
    by_day = {}
    for d, lag in lags:
        by_day.setdefault(d, []).append(lag)
    for r in cq.approx_click_lag_quantiles(spark, base).collect():
        values = sorted(by_day[r.arrival_date])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, (r.arrival_date, q, got)
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_user_sessions_equal_a_simple_scan(spark):
    base = data_dir("odd")
    clicks = cq.accepted_clicks(spark, base).select("userid", "ts").toPandas()
    want = []
    for user, group in clicks.groupby("userid"):
        minutes = sorted(set(int(t) // 60000 for t in group["ts"]))
        sessions, current = [], [minutes[0]]
        for m in minutes[1:]:
            if m - current[-1] > 30:
                sessions.append(current)
                current = [m]
            else:
                current.append(m)
        sessions.append(current)
        for run in sessions:
            inside = group[(group["ts"] // 60000 >= run[0]) & (group["ts"] // 60000 <= run[-1])]
            want.append((user, int(inside["ts"].min()), int(inside["ts"].max()), len(inside), len(run)))
    got = [
        (r.userid, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
         int(r.session_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.clicks, r.active_minutes)
        for r in cq.user_sessions(spark, base).collect()
    ]
    assert sorted(got) == sorted(want)


def test_restated_totals_are_those_of_a_clean_log(spark):
    """Made-up lines with doubled spaces and other spellings: repaired, they count like clean ones."""
    clean = [f"{1704067200000 + 1000 * k} Nord Årevo u{k % 3} A{k % 2}" for k in range(40)]
    spoilt = [v.replace(" Nord", "  nord").replace("Å", "A\u030a") if k % 3 else v for k, v in enumerate(clean)]
    stored = [("2024-01-01", "u0", "A0", 4)]
    tables = {
        "ad_city": spark.createDataFrame([(1, "Årevo", "Nord", 1)], "city_id long, city_name string, area string, weight int"),
        "ad_catalog": spark.createDataFrame([("A0", "x", "y"), ("A1", "x", "y")], "adid string, advertiser string, campaign string"),
        "black_list": spark.createDataFrame([("u9",)], "userid string"),
        "user_ad_count": spark.createDataFrame(stored, "dt string, userid string, adid string, count long"),
        "area_city_ad_count": spark.createDataFrame([("2023-12-31", "Nord", "Årevo", "A0", 7)], "dt string, area string, city string, adid string, count long"),
    }
    totals = []
    for lines in (clean, spoilt):
        folder = tempfile.mkdtemp(prefix="tallystream-test-")
        log = records(spark, lines).withColumn("arrival_ts", F.timestamp_seconds(1704067200 + 3 * F.col("kafka_offset")))
        for name, rows in {**tables, "ad_click_log": log}.items():
            rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        result = cq.totals_restatement(spark, folder, threshold=6, restated_dir=f"{folder}/restated")
        totals.append({tuple(r)[:4]: (r.booked, r.restated) for r in result.collect()})
        banned = {r.userid for r in spark.read.parquet(f"{folder}/restated/black_list").collect()}
        assert banned == {"u0", "u1", "u2", "u9"}
    assert all(booked == restated for booked, restated in totals[0].values())
    assert {k: r for k, (_, r) in totals[1].items() if r} == {k: r for k, (_, r) in totals[0].items()}
    assert any(booked != restated for booked, restated in totals[1].values())


def test_accepted_clicks_read_the_log_once(spark):
    accepted = ClickInputs(spark, data_dir("sf0.001")).accepted
    accepted.collect()
    final = accepted._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("FileScan parquet" in line and "kafka_offset" in line for line in final.splitlines()) == 1


def test_lines_are_split_once(spark):
    plan = parse_clicks(spark.createDataFrame([], CLICK_LOG_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") <= 1
