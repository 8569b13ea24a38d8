"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

The folder holding the scale-factor folders comes from the TEST_DATA_DIR environment
variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "ad_click_log",
    "ad_city",
    "black_list",
    "user_ad_count",
    "area_city_ad_count",
    "word_lines",
    "queued_numbers",
    "ad_impressions",
    "ad_catalog",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def data_dir(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"{name} is not under TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tallystream-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tallystream-ckpt-"))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(frame: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = frame[columns].copy()
    for col in columns:
        series = out[col]
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]").astype("int64")
        elif pd.api.types.is_float_dtype(series):
            values = [
                None if pd.isna(x) else (int(x) if float(x).is_integer() else round(x, 9))
                for x in series
            ]
            out[col] = pd.Series(values, index=series.index, dtype=object)
        else:
            out[col] = pd.Series(
                [None if (x is None or x is pd.NA or (isinstance(x, float) and pd.isna(x))) else x
                 for x in series],
                index=series.index,
                dtype=object,
            )
    return out.sort_values(columns, key=lambda s: s.map(repr)).reset_index(drop=True)


def assert_same_rows(spark_df, con, sql: str) -> int:
    expected = con.execute(sql).df()
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    left = normalize(got, columns)
    right = normalize(expected, columns)
    assert len(left) == len(right), f"row count {len(left)} != expected {len(right)}"
    mismatch = (left.astype(str) != right.astype(str)).any(axis=1)
    if mismatch.any():
        first = mismatch.idxmax()
        raise AssertionError(
            f"{int(mismatch.sum())} rows differ; first:\n{left.iloc[first].to_dict()}\n"
            f"expected:\n{right.iloc[first].to_dict()}"
        )
    return len(left)
