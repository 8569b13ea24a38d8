"""The blacklist feedback loop, computed for a whole table of batches at once.

Rules: clicks are processed in batch order; a click is accepted when its user is not on
the blacklist at the start of its batch; after each batch, every (dt, userid, adid) key
with accepted clicks in that batch whose running total (stored count plus accepted
clicks so far) reaches the threshold bans its user from the next batch on, for every
day and ad.  The crossing batch stays accepted and bans are never lifted.

Until a user is banned, all of the user's clicks are accepted.  So the first crossing of
a user who was not listed beforehand can be read from the unfiltered clicks, with a
running sum per key over batches, and no batch-by-batch loop is needed:

1. pre-aggregate clicks of unlisted users to (dt, userid, adid, batch_id) counts;
2. add the stored count and a running sum over batches per key;
3. the ban batch of a user is the first batch in which any of its keys reaches the
   threshold;
4. a click is accepted when its user is unlisted and either never banned or the click's
   batch is not after the ban batch.

Step 1 shrinks the data to at most one row per key and batch before any shuffle, so a
crawler that sends a third of all clicks costs one row per batch and key in the running
sum.  The final step is one join of the clicks with a per-user status table; adaptive
execution broadcasts that table when its measured size is small and otherwise splits
skewed user partitions of a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.sources.tables import USER_KEY

DEFAULT_THRESHOLD = 30


def key_batch_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (dt, userid, adid, batch_id): the pre-aggregate of the running sums."""
    return clicks.groupBy(*USER_KEY, "batch_id").agg(F.count(F.lit(1)).alias("n"))


def running_totals(clicks: DataFrame, listed: DataFrame, stored: DataFrame) -> DataFrame:
    """Running total of every key after each batch in which the key has clicks.

    Users already listed are left out: their clicks are never counted.  ``stored`` holds
    one row per key with the count stored before the stream.
    """
    # An anti-join would be moved below the removal of repeated records, which could then not be
    # shared with other readers of the clicks.
    flagged = listed.select("userid", F.lit(True).alias("listed"))
    per_batch = key_batch_counts(clicks).join(flagged, "userid", "left").where("listed IS NULL").drop("listed")
    with_stored = per_batch.join(
        stored.select(*USER_KEY, F.col("count").alias("stored")), USER_KEY, "left"
    )
    by_batch = (
        Window.partitionBy(*USER_KEY)
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return with_stored.withColumn(
        "total", F.coalesce(F.col("stored"), F.lit(0)) + F.sum("n").over(by_batch)
    )


def first_crossings(totals: DataFrame, threshold: int) -> DataFrame:
    """Per banned user: the first batch in which one of its keys reached the threshold."""
    return (
        totals.where(F.col("total") >= threshold)
        .groupBy("userid")
        .agg(F.min("batch_id").alias("ban_batch"))
    )


def ban_triggers(totals: DataFrame, bans: DataFrame, threshold: int) -> DataFrame:
    """Per banned user: the key that triggered the ban and its running total then.

    Among the keys crossing in the ban batch, the smallest by dt and then adid (code
    point order) is reported.
    """
    crossing = totals.where(F.col("total") >= threshold).join(
        bans.withColumnRenamed("ban_batch", "batch_id"), ["userid", "batch_id"], "left_semi"
    )
    first = F.min(F.struct("dt", "adid", "total"))
    return crossing.groupBy("userid").agg(first.alias("t")).select(
        "userid",
        F.col("t.dt").alias("trigger_dt"),
        F.col("t.adid").alias("trigger_adid"),
        F.col("t.total").alias("trigger_total"),
    )


def ban_latency(
    clicks: DataFrame, totals: DataFrame, bans: DataFrame, threshold: int, batch_ms: int = 3_000
) -> DataFrame:
    """Per banned user: when its count crossed the threshold, and how long the ban then took.

    A ban takes effect when its batch ends.  Only the clicks of a user's banning batch are
    put in order of arrival, so no window holds more than one batch of one key.
    """
    banning = bans.withColumnRenamed("ban_batch", "batch_id")
    crossing = totals.where(F.col("total") >= threshold).join(banning, ["userid", "batch_id"], "left_semi")
    keys = crossing.select(*USER_KEY, "batch_id", (F.col("total") - F.col("n")).alias("before"))
    nth = F.row_number().over(Window.partitionBy(*USER_KEY, "batch_id").orderBy("arrival_ts"))
    counted = clicks.select(*USER_KEY, "batch_id", "arrival_ts").join(keys, [*USER_KEY, "batch_id"])
    return (
        counted.withColumn("reached", F.col("before") + nth)
        .where(F.col("reached") >= threshold)
        .groupBy("userid", F.col("batch_id").alias("ban_batch"))
        .agg(F.min("arrival_ts").alias("crossed_at"))
        .withColumn("latency_ms", (F.col("ban_batch") + 1) * batch_ms - F.unix_millis("crossed_at"))
    )


def user_status(listed: DataFrame, bans: DataFrame) -> DataFrame:
    """One row per user who is ever blocked: listed beforehand, or banned at a batch."""
    before = listed.select(
        "userid", F.lit(None).cast("long").alias("ban_batch"), F.lit(True).alias("prelisted")
    )
    during = bans.select("userid", "ban_batch", F.lit(False).alias("prelisted"))
    return before.unionByName(during)


def accept(clicks: DataFrame, status: DataFrame) -> DataFrame:
    """Clicks that pass the blacklist as it stands at the start of their batch."""
    joined = clicks.join(status, "userid", "left")
    passes = F.col("prelisted").isNull() | (
        ~F.col("prelisted") & (F.col("batch_id") <= F.col("ban_batch"))
    )
    return joined.where(passes).select(*clicks.columns)


@dataclass(frozen=True)
class Replay:
    """The outcome of running the feedback loop over a table of parsed clicks."""

    clicks: DataFrame
    listed: DataFrame
    totals: DataFrame
    bans: DataFrame
    status: DataFrame
    threshold: int

    @property
    def accepted(self) -> DataFrame:
        return accept(self.clicks, self.status)

    @property
    def dropped(self) -> DataFrame:
        """Clicks removed by the blacklist, with ``prelisted`` telling which list removed them."""
        joined = self.clicks.join(self.status, "userid", "inner")
        blocked = F.col("prelisted") | (F.col("batch_id") > F.col("ban_batch"))
        return joined.where(blocked).select(*self.clicks.columns, "prelisted")

    def final_blacklist(self) -> DataFrame:
        """Stored entries verbatim (no ban batch) plus every user banned during the run."""
        return self.listed.select("userid", F.lit(None).cast("long").alias("ban_batch")).unionByName(
            self.bans.select("userid", "ban_batch")
        )


def replay(
    clicks: DataFrame, listed: DataFrame, stored: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> Replay:
    """Run the feedback loop over ``clicks`` (parsed clicks with ``batch_id``).

    ``listed`` is the blacklist before the first batch (one row per userid) and
    ``stored`` the stored (dt, userid, adid) totals before the first batch.
    """
    totals = running_totals(clicks, listed, stored)
    bans = first_crossings(totals, threshold)
    return Replay(clicks, listed, totals, bans, user_status(listed, bans), threshold)


def updated_user_totals(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stored (dt, userid, adid) totals plus the accepted clicks of each key."""
    delta = accepted.groupBy(*USER_KEY).agg(F.count(F.lit(1)).alias("count"))
    return (
        stored.select(*USER_KEY, "count")
        .unionByName(delta)
        .groupBy(*USER_KEY)
        .agg(F.sum("count").cast("long").alias("count"))
    )


def threshold_sweep(
    clicks: DataFrame, listed: DataFrame, stored: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Accepted clicks and bans of the feedback loop at several thresholds, in one pass.

    The running totals before a user's ban do not depend on the threshold, so they are
    computed once.  Each crossing row is expanded only to the listed thresholds it
    reaches, and dropped clicks are counted from per-(user, batch) pre-aggregates
    expanded once per threshold, never from raw clicks.
    """
    levels = F.array(*[F.lit(int(t)).cast("long") for t in thresholds])
    totals = running_totals(clicks, listed, stored)
    bans = (
        totals.select(
            "userid",
            "batch_id",
            F.explode(F.filter(levels, lambda t: F.col("total") >= t)).alias("threshold"),
        )
        .groupBy("threshold", "userid")
        .agg(F.min("batch_id").alias("ban_batch"))
    )
    flagged = listed.select("userid", F.lit(True).alias("prelisted"))
    per_user_batch = (
        clicks.groupBy("userid", "batch_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(flagged, "userid", "left")
        .select("userid", "batch_id", "n", F.explode(levels).alias("threshold"), "prelisted")
    )
    blocked = F.coalesce(F.col("prelisted"), F.lit(False)) | (
        F.col("batch_id") > F.col("ban_batch")
    )
    outcome = (
        per_user_batch.join(bans, ["threshold", "userid"], "left")
        .groupBy("threshold")
        .agg(
            F.sum("n").alias("clicks"),
            F.sum(F.when(blocked, F.col("n")).otherwise(0)).alias("dropped"),
        )
    )
    ban_stats = bans.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("new_bans"), F.max("ban_batch").alias("last_ban_batch")
    )
    grid = clicks.sparkSession.createDataFrame([(int(t),) for t in thresholds], "threshold long")
    clicks_n = F.coalesce(F.col("clicks"), F.lit(0)).cast("long")
    dropped_n = F.coalesce(F.col("dropped"), F.lit(0)).cast("long")
    return (
        grid.join(outcome, "threshold", "left")
        .join(ban_stats, "threshold", "left")
        .select(
            "threshold",
            clicks_n.alias("clicks"),
            (clicks_n - dropped_n).alias("accepted"),
            dropped_n.alias("dropped"),
            F.coalesce(F.col("new_bans"), F.lit(0)).cast("long").alias("new_bans"),
            F.col("last_ban_batch").cast("long"),
        )
    )
