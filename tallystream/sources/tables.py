"""Declared schemas of the click-stream tables and a loader that never infers one.

The schemas are fixed so that a job reading a topic landing, a stored counter table or
a line stream binds columns by name and type, not by whatever a file happens to hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw click messages with the column layout of a Kafka topic landing.
CLICK_LOG_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)

CITY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("weight", T.IntegerType()),
    ]
)

BLACK_LIST_SCHEMA = T.StructType([T.StructField("userid", T.StringType())])

USER_AD_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("adid", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

AREA_CITY_AD_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("adid", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

WORD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

QUEUED_NUMBERS_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.LongType()),
        T.StructField("queued_ts", T.TimestampType()),
        T.StructField("value", T.IntegerType()),
    ]
)

AD_IMPRESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("minute_ts", T.TimestampType()),
        T.StructField("area", T.StringType()),
        T.StructField("adid", T.StringType()),
        T.StructField("impressions", T.LongType()),
    ]
)

AD_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("adid", T.StringType()),
        T.StructField("advertiser", T.StringType()),
        T.StructField("campaign", T.StringType()),
    ]
)

SCHEMAS = {
    "ad_click_log": CLICK_LOG_SCHEMA,
    "ad_city": CITY_SCHEMA,
    "black_list": BLACK_LIST_SCHEMA,
    "user_ad_count": USER_AD_COUNT_SCHEMA,
    "area_city_ad_count": AREA_CITY_AD_COUNT_SCHEMA,
    "word_lines": WORD_LINES_SCHEMA,
    "queued_numbers": QUEUED_NUMBERS_SCHEMA,
    "ad_impressions": AD_IMPRESSIONS_SCHEMA,
    "ad_catalog": AD_CATALOG_SCHEMA,
}

USER_KEY = ["dt", "userid", "adid"]
AREA_KEY = ["dt", "area", "city", "adid"]
RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stored_user_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored daily user/ad totals, one row per key (repeated rows of a key are copies)."""
    return load_table(spark, base_dir, "user_ad_count").dropDuplicates(USER_KEY)


def stored_area_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored daily area/city/ad totals, one row per key (repeated rows are copies)."""
    return load_table(spark, base_dir, "area_city_ad_count").dropDuplicates(AREA_KEY)


def black_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users banned before the stream starts, one row per stored string."""
    return load_table(spark, base_dir, "black_list").where("userid IS NOT NULL").distinct()
