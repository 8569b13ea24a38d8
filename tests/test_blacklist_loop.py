"""The closed-form blacklist replay against a batch-by-batch simulation of the rules."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallystream.operators import blacklist as bl
from tallystream.operators.reports import add_to_stored
from tallystream.plans.inputs import ClickInputs
from tallystream.sources.tables import AREA_KEY, USER_KEY

from conftest import data_dir


def simulate(clicks: pd.DataFrame, listed: set[str], stored: dict, threshold: int):
    """Process batches one at a time, exactly as the live job does."""
    banned = set(listed)
    totals = defaultdict(int, stored)
    accepted_ids = []
    ban_batch = {}
    for batch_id, batch in clicks.sort_values("batch_id").groupby("batch_id", sort=True):
        ok = batch[~batch["userid"].isin(banned)]
        accepted_ids.extend(ok["row"].tolist())
        touched = set()
        for row in ok.itertuples():
            key = (row.dt, row.userid, row.adid)
            totals[key] += 1
            touched.add(key)
        for key in touched:
            if totals[key] >= threshold and key[1] not in banned:
                banned.add(key[1])
                ban_batch[key[1]] = batch_id
    return set(accepted_ids), ban_batch, totals


@pytest.mark.parametrize("folder,threshold", [("sf0.001", 30), ("odd", 30), ("odd", 5), ("sf0.001", 3)])
def test_replay_equals_batch_by_batch_simulation(spark, folder, threshold):
    inputs = ClickInputs(spark, data_dir(folder), threshold)
    clicks = inputs.clicks.withColumn(
        "row", F.concat_ws("/", "topic", "kafka_partition", "kafka_offset")
    )
    pdf = clicks.select("row", "batch_id", *USER_KEY).toPandas()
    listed = {r.userid for r in inputs.listed.collect()}
    stored = {(r.dt, r.userid, r.adid): r["count"] for r in inputs.stored_users.collect()}
    want_ids, want_bans, want_totals = simulate(pdf, listed, stored, threshold)

    result = bl.replay(clicks, inputs.listed, inputs.stored_users, threshold)
    got_ids = {r.row for r in result.accepted.select("row").collect()}
    got_bans = {r.userid: r.ban_batch for r in result.bans.collect()}
    assert got_ids == want_ids
    assert got_bans == want_bans
    totals = add_to_stored(inputs.stored_users, result.accepted, USER_KEY).collect()
    assert {(r.dt, r.userid, r.adid): r["count"] for r in totals} == {
        k: v for k, v in want_totals.items() if v > 0
    }


def test_hand_worked_feedback_case(spark):
    # Made-up clicks: each row stands for n identical clicks; u9 is listed beforehand.
    rows = [
        (0, "2024-01-01", "N", "A", "u1", "a1", 2),
        (0, "2024-01-01", "N", "A", "u2", "a1", 2),
        (0, "2024-01-01", "E", "B", "u3", "a1", 2),
        (0, "2024-01-01", "E", "B", "u9", "a1", 1),
        (1, "2024-01-01", "N", "A", "u1", "a1", 2),
        (1, "2024-01-01", "N", "A", "u2", "a2", 2),
        (1, "2024-01-02", "E", "B", "u3", "a1", 2),
        (2, "2024-01-02", "N", "A", "u1", "a2", 1),
        (2, "2024-01-01", "E", "B", "u3", "a1", 1),
        (3, "2024-01-02", "E", "B", "u3", "a1", 1),
    ]
    expanded = [r[:6] for r in rows for _ in range(r[6])]
    clicks = spark.createDataFrame(
        expanded, "batch_id long, dt string, area string, city string, userid string, adid string"
    )
    listed = spark.createDataFrame([("u9",)], "userid string")
    stored = spark.createDataFrame([], "dt string, userid string, adid string, count long")
    result = bl.replay(clicks, listed, stored, 3)
    accepted = result.accepted
    per_batch = {r.batch_id: r["count"] for r in accepted.groupBy("batch_id").count().collect()}
    assert [per_batch.get(b, 0) for b in range(4)] == [6, 6, 1, 0]
    final = {r.userid: r.ban_batch for r in result.final_blacklist().collect()}
    assert final == {"u9": None, "u1": 1, "u3": 2}
    users = {
        (r.dt, r.userid, r.adid): r["count"]
        for r in add_to_stored(stored, accepted, USER_KEY).collect()
    }
    assert users == {
        ("2024-01-01", "u1", "a1"): 4,
        ("2024-01-01", "u2", "a1"): 2,
        ("2024-01-01", "u2", "a2"): 2,
        ("2024-01-01", "u3", "a1"): 3,
        ("2024-01-02", "u3", "a1"): 2,
    }
    area_stored = spark.createDataFrame(
        [], "dt string, area string, city string, adid string, count long"
    )
    areas = {
        tuple(r[k] for k in AREA_KEY): r["count"]
        for r in add_to_stored(area_stored, accepted, AREA_KEY).collect()
    }
    assert areas == {
        ("2024-01-01", "N", "A", "a1"): 6,
        ("2024-01-01", "N", "A", "a2"): 2,
        ("2024-01-01", "E", "B", "a1"): 3,
        ("2024-01-02", "E", "B", "a1"): 2,
    }
