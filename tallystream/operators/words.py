"""Word counting over text lines: per batch, per sliding window, cumulative, top-k.

Tokens come from ``space_tokens`` (single-space split, trailing empty tokens dropped,
nothing normalized).  Counts are grouped aggregates with map-side partial aggregation,
so a very frequent word costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.clicks import floor_div
from tallystream.functions.text import space_tokens

WORD_BATCH_MS = 3_000
WORD_WINDOW_MS = 12_000
WORD_SLIDE_MS = 6_000


def explode_words(lines: DataFrame) -> DataFrame:
    """One row per token: line_id, 0-based position and the token verbatim."""
    return lines.select(
        "line_id",
        F.posexplode(space_tokens(F.col("value"))).alias("position", "word"),
    ).select("line_id", F.col("position").cast("int"), "word")


def tokens_with_arrival(lines: DataFrame) -> DataFrame:
    """Tokens of each line, stamped with the line's arrival time."""
    return lines.select("arrival_ts", F.explode(space_tokens(F.col("value"))).alias("word"))


def batch_word_counts(lines: DataFrame, batch_ms: int = WORD_BATCH_MS) -> DataFrame:
    """Occurrences of each token within each arrival batch."""
    return (
        tokens_with_arrival(lines)
        .withColumn("batch_id", floor_div(F.unix_millis(F.col("arrival_ts")), batch_ms))
        .groupBy("batch_id", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def window_word_counts(
    lines: DataFrame, length_ms: int = WORD_WINDOW_MS, slide_ms: int = WORD_SLIDE_MS
) -> DataFrame:
    """Occurrences of each token per sliding arrival window ``[start, start + length)``.

    Tokens are first counted per pane (one slide of arrivals); each pane count then
    joins the ``length / slide`` windows that contain it, so the expansion applies to
    pane counts, not to tokens.  Windows start at multiples of the slide from the epoch.
    """
    if length_ms % slide_ms:
        raise ValueError("the window length must be a multiple of the slide")
    per_window = length_ms // slide_ms
    panes = (
        tokens_with_arrival(lines)
        .withColumn("pane", floor_div(F.unix_millis(F.col("arrival_ts")), slide_ms))
        .groupBy("pane", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return window_counts_from_panes(panes, length_ms, slide_ms, per_window)


def window_counts_from_panes(
    panes: DataFrame, length_ms: int, slide_ms: int, per_window: int
) -> DataFrame:
    """Sum (pane, word, n) counts into the windows that contain each pane."""
    starts = panes.select(
        "word",
        "n",
        F.explode(F.sequence(F.col("pane") - (per_window - 1), F.col("pane"))).alias("slot"),
    )
    return (
        starts.groupBy("slot", "word")
        .agg(F.sum("n").cast("long").alias("count"))
        .select(
            F.timestamp_millis(F.col("slot") * slide_ms).alias("window_start"),
            F.timestamp_millis(F.col("slot") * slide_ms + length_ms).alias("window_end"),
            "word",
            "count",
        )
    )


def top_words(window_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words per window; ties go to the smaller word."""
    order = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("word"))
    return (
        window_counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("window_start", F.col("rank").cast("int"), "word", "count")
    )


def batch_preview(batch_counts: DataFrame, rows: int = 10) -> DataFrame:
    """At most ``rows`` word counts of every batch, most frequent first."""
    order = Window.partitionBy("batch_id").orderBy(F.col("count").desc(), F.col("word"))
    return (
        batch_counts.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= rows)
        .select("batch_id", "word", "count")
    )


def word_totals(lines: DataFrame) -> DataFrame:
    """Occurrences of each token over all lines, and the number of lines containing it.

    Each line contributes one row per token (an occurrence) and one row per distinct
    token of the line (a containing line; ``line_id`` is unique, so a row is one line),
    so both counts come from a single partially aggregated shuffle on the word.
    """
    tokens = space_tokens(F.col("value"))
    occurrences = lines.select(
        F.explode(tokens).alias("word"), F.lit(1).alias("occurrence"), F.lit(0).alias("line")
    )
    containing = lines.select(
        F.explode(F.array_distinct(tokens)).alias("word"),
        F.lit(0).alias("occurrence"),
        F.lit(1).alias("line"),
    )
    return (
        occurrences.unionByName(containing)
        .groupBy("word")
        .agg(
            F.sum("occurrence").cast("long").alias("count"),
            F.sum("line").cast("long").alias("lines"),
        )
    )


def approx_distinct_words_daily(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per arrival day: exact line count and a HyperLogLog++ estimate of distinct tokens."""
    exploded = lines.select(
        F.date_format(F.col("arrival_ts"), "yyyy-MM-dd").alias("arrival_date"),
        F.posexplode_outer(space_tokens(F.col("value"))).alias("position", "word"),
    )
    first_of_line = F.col("position").isNull() | (F.col("position") == 0)
    return exploded.groupBy("arrival_date").agg(
        F.count(F.when(first_of_line, 1)).alias("lines"),
        F.approx_count_distinct("word", rsd).cast("double").alias("words_estimate"),
    )
