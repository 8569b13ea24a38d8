"""Line-stream and queue queries against reference SQL, hand-worked cases and bounds."""

from __future__ import annotations

import datetime as dt

import pytest
from tallystream.operators import words
from tallystream.plans import word_sql as sql


def _lines(spark, rows):
    base = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    data = [(i, base + dt.timedelta(seconds=s), v) for i, (s, v) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id long, arrival_ts timestamp, value string")


def test_hand_worked_windows(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    lines = _lines(spark, [(1, "a b a"), (4, "b"), (7, "a c"), (13, "c")])
    batches = {(r.batch_id, r.word): r["count"] for r in words.batch_word_counts(lines).collect()}
    assert batches == {(0, "a"): 2, (0, "b"): 1, (1, "b"): 1, (2, "a"): 1, (2, "c"): 1, (4, "c"): 1}
    windows = {}
    for r in words.window_word_counts(lines).collect():
        start = int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp())
        windows.setdefault(start, {})[r.word] = r["count"]
    assert windows == {
        -6: {"a": 2, "b": 2},
        0: {"a": 3, "b": 2, "c": 1},
        6: {"a": 1, "c": 2},
        12: {"c": 1},
    }
