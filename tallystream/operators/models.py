"""Models over click behaviour: next-day ad forecasts, blacklist risk scores, user clusters.

Features are grouped aggregates of the clicks (one row per user or per ad and day), so
a heavy user or ad contributes one feature row however many clicks it has.  Models are
``pyspark.ml`` estimators trained on those rows in the cluster; nothing is collected.
Train/test splits and initializations are seeded and depend only on keys, so a run is
reproducible.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.clicks import md5_bucket
from tallystream.session import materialize

SEED = 42


def held_out(key: str, seed: str = str(SEED), percent: int = 20):
    """True for about ``percent`` % of keys, chosen by a hash of the key."""
    return md5_bucket(F.concat(F.lit(seed), F.lit(":"), F.col(key)), 100) < percent


# --- users ------------------------------------------------------------------------------


def user_behaviour(clicks: DataFrame) -> DataFrame:
    """Per user: volume, pace and spread of its clicks over days, hours, ads and cities.

    The largest daily count on one ad is left out on purpose: it decides a ban by rule.
    """
    hour = F.floor(F.col("ts") / 3_600_000)
    per_key = clicks.groupBy("userid", hour.alias("hour"), "adid", "city").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_key.groupBy("userid", "hour").agg(F.sum("n").alias("n")).groupBy("userid").agg(
        F.sum("n").alias("clicks"),
        F.count(F.lit(1)).alias("hours"),
        F.countDistinct(F.floor(F.col("hour") / 24)).alias("days"),
        F.max("n").alias("busiest_hour"),
    )
    ads = per_key.select("userid", "adid").distinct().groupBy("userid").agg(F.count(F.lit(1)).alias("ads"))
    cities = per_key.select("userid", "city").distinct().groupBy("userid").agg(F.count(F.lit(1)).alias("cities"))
    return per_hour.join(ads, "userid").join(cities, "userid").select(
        "userid",
        F.log1p("clicks").alias("log_clicks"),
        F.log1p("hours").alias("log_hours"),
        F.col("days").cast("double").alias("days"),
        F.log1p("busiest_hour").alias("log_busiest_hour"),
        (F.col("ads") / F.col("clicks")).alias("ads_per_click"),
        (F.col("cities") / F.col("clicks")).alias("cities_per_click"),
        F.col("clicks").cast("long").alias("clicks"),
    )


USER_FEATURES = ["log_clicks", "log_hours", "days", "log_busiest_hour", "ads_per_click", "cities_per_click"]


def clicks_before_ban(accepted: DataFrame, bans: DataFrame) -> DataFrame:
    """Accepted clicks without those of the batch that banned their user."""
    ended = bans.select("userid", "ban_batch")
    before = F.col("ban_batch").isNull() | (F.col("batch_id") < F.col("ban_batch"))
    return accepted.join(ended, "userid", "left").where(before).select(*accepted.columns)


def blacklist_risk(clicks: DataFrame, banned: DataFrame) -> DataFrame:
    """Score each user's chance of joining the blacklist from its clicks before any ban.

    A logistic regression is trained on 80 % of users (by a hash of the userid) with
    blacklist membership as the label; every user gets a score, and ``split`` tells
    whether it was held out, so accuracy can be measured on unseen users.
    """
    features = user_behaviour(clicks)
    labelled = (
        features.join(banned.select("userid", F.lit(1.0).alias("label")), "userid", "left")
        .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0)))
        .withColumn("split", F.when(held_out("userid"), "test").otherwise("train"))
    )
    labelled = materialize(labelled, "user-features")
    # Banned users are rare; weight each class by the other's share so both count equally.
    counts = labelled.where(F.col("split") == "train").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")
    ).first()
    pos = float(counts["pos"] or 0.0)
    n = float(counts["n"] or 0.0)
    w_pos = (n - pos) / n if n and pos else 0.5
    weighted = labelled.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(w_pos)).otherwise(F.lit(1.0 - w_pos))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=USER_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=50
            ),
        ]
    )
    labelled = weighted
    model = pipeline.fit(labelled.where(F.col("split") == "train"))
    scored = model.transform(labelled)
    return scored.select(
        "userid",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("score"),
        F.col("prediction").cast("int").alias("predicted"),
        "split",
        "clicks",
    )


def user_clusters(clicks: DataFrame, cities: DataFrame, k: int = 6, max_iter: int = 30) -> DataFrame:
    """Group users into ``k`` clusters by their mix of hours, cities and ads (k-means).

    Per user: the share of clicks in each of the 24 UTC hours and in each city of the city
    dimension (plus unknown), concentration on its top ad, and volume.  Pivot values are
    fixed lists (24 hours, the dimension's cities), so each pivot is one aggregation.
    """
    hours = list(range(24))
    names = [r.city_name for r in cities.select("city_name").distinct().orderBy("city_name").collect()]
    number = {name: k for k, name in enumerate(names)}
    city = F.coalesce(F.create_map(*(F.lit(x) for pair in number.items() for x in pair))[F.col("city")], F.lit(len(names)))
    with_hour = clicks.select("userid", F.hour(F.timestamp_millis(F.col("ts"))).alias("hour"), city.alias("city"))
    by_hour = with_hour.groupBy("userid").pivot("hour", hours).agg(F.count(F.lit(1)))
    by_city = with_hour.groupBy("userid").pivot("city", list(range(len(names) + 1))).agg(F.count(F.lit(1)))
    by_city = by_city.toDF("userid", *(f"c{k}" for k in range(len(names) + 1)))
    per_ad = clicks.groupBy("userid", "adid").agg(F.count(F.lit(1)).alias("n"))
    concentration = per_ad.groupBy("userid").agg(
        F.sum("n").alias("clicks"), F.max("n").alias("top_ad"), F.count(F.lit(1)).alias("ads")
    )
    hour_cols = [F.coalesce(F.col(f"`{h}`"), F.lit(0)) / F.col("clicks") for h in hours]
    city_cols = [F.coalesce(F.col(f"c{k}"), F.lit(0)) / F.col("clicks") for k in range(len(names) + 1)]
    table = concentration.join(by_hour, "userid").join(by_city, "userid")
    feature_names = [f"h{h}" for h in hours] + [f"city{k}" for k in range(len(names) + 1)] + [
        "top_ad_share",
        "log_ads",
        "log_clicks",
    ]
    features = table.select(
        "userid",
        F.col("clicks").cast("long").alias("clicks"),
        *[c.alias(n) for c, n in zip(hour_cols + city_cols, feature_names)],
        (F.col("top_ad") / F.col("clicks")).alias("top_ad_share"),
        F.log1p("ads").alias("log_ads"),
        F.log1p("clicks").alias("log_clicks"),
    )
    features = materialize(features, "cluster-features")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_names, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "userid", F.col("cluster").cast("int").alias("cluster"), "clicks", "top_ad_share"
    )


# --- ads --------------------------------------------------------------------------------

AD_FEATURES = ["clicks", "clicks_7d", "clicks_last_6h", "active_days_7d"]
DAY_MS = 86_400_000


def ad_day_features(accepted: DataFrame, end_ms: int, history_days: int) -> DataFrame:
    """Per ad and day back from ``end_ms`` (0 is the last 24 hours): clicks and what led to them.

    Every ad has a row for each of the last ``history_days`` since its first click, with 0 clicks
    where it had none.  ``next_clicks`` are those of the following day.
    """
    age_ms = F.lit(end_ms) - F.col("ts")
    age = F.when(age_ms <= 0, 0).otherwise(F.floor((age_ms - 1) / DAY_MS)).cast("int")
    daily = (
        accepted.select("adid", F.least(age, F.lit(history_days)).alias("days_ago"), F.pmod(age_ms - 1, F.lit(DAY_MS)).alias("before_end"))
        .groupBy("adid", "days_ago")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count(F.when(F.col("before_end") < DAY_MS // 4, 1)).alias("clicks_last_6h"),
        )
    )
    # Older clicks only tell that the ad was there before.
    first = F.least(F.max("days_ago"), F.lit(history_days - 1)).alias("first")
    every = daily.groupBy("adid").agg(first).select(
        "adid", F.explode(F.sequence(F.lit(0), F.col("first"))).alias("days_ago")
    )
    by_day = Window.partitionBy("adid").orderBy(F.col("days_ago").desc())
    week = by_day.rowsBetween(-6, 0)
    filled = every.join(daily, ["adid", "days_ago"], "left").na.fill(0, ["clicks", "clicks_last_6h"])
    return filled.select(
        "adid",
        "days_ago",
        F.col("clicks").cast("double"),
        F.sum("clicks").over(week).cast("double").alias("clicks_7d"),
        F.col("clicks_last_6h").cast("double"),
        F.count(F.when(F.col("clicks") > 0, 1)).over(week).cast("double").alias("active_days_7d"),
        F.lead("clicks").over(by_day).cast("double").alias("next_clicks"),
    )


def next_day_forecast(accepted: DataFrame, history_days: int = 90) -> DataFrame:
    """Forecast each ad's accepted clicks for the 24 hours after the last arrival.

    A linear regression learns the following day's clicks from an ad's days in the last
    ``history_days``.  The last day is kept from learning: ``last_day_forecast`` is what the
    same model expected of it, beside the clicks that came (``last_day_clicks``), so that
    users see how far to trust the forecast.  It is null for ads that were new that day.
    """
    last = accepted.agg(F.max(F.unix_millis("arrival_ts"))).first()[0]
    schema = "adid string, forecast_from timestamp, forecast_clicks double, last_day_clicks long, last_day_forecast double"
    if last is None:
        return accepted.sparkSession.createDataFrame([], schema)
    days = materialize(ad_day_features(accepted, last + 1, history_days), "ad-day-features")
    history = days.where("days_ago > 1")
    if history.isEmpty():
        raise ValueError("a forecast needs accepted clicks on at least three days")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=AD_FEATURES, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="next_clicks", regParam=0.1),
        ]
    )
    scored = pipeline.fit(history).transform(days.where("days_ago < 2"))
    expected = F.greatest("prediction", F.lit(0.0))
    newest, before = F.col("days_ago") == 0, F.col("days_ago") == 1
    return scored.groupBy("adid").agg(
        F.timestamp_millis(F.lit(last + 1)).alias("forecast_from"),
        F.max(F.when(newest, expected)).alias("forecast_clicks"),
        F.max(F.when(newest, F.col("clicks"))).cast("long").alias("last_day_clicks"),
        F.max(F.when(before, expected)).alias("last_day_forecast"),
    )
