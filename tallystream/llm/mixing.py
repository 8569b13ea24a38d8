"""Mix sources to target weights by repeating and dropping whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Sources up to this number are broadcast (about 100 bytes each); more are joined by shuffle.
BROADCAST_SOURCES = 100_000
# Draws are whole numbers below this.  A source's taken words are set to half of 1/4096 of it.
DRAWS = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """The words each source shall give: (source, source_size, target).

    ``sizes`` has a row per source.  In code point order, null last, sources take the
    weights in turn.  All targets together are ``share`` times all words; a target stops at
    ``most`` times its source's words, and the rest is dealt out again by weight.  Sources
    reach that stop in the order of words per weight, so one ordered pass finds who stops.
    The windows see one row per source, never the documents.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * most
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        # The first source that its share doesn't fill sets the level of all after it.
        .withColumn("open", F.col("level") * F.col("weight") < F.col("cap"))
        .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
    )
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return filled.select("source", "source_size", target.alias("target"))


def last_draws(parts: DataFrame, targets: DataFrame) -> DataFrame:
    """Each source's whole repetitions (``times``) and the draw ``below`` which one more is taken.

    ``parts`` has the words of every source by draw.  Taken in the order of draws, parts are added
    as long as that brings the source nearer to its target.
    """
    targets = targets.withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    taken = F.sum("size").over(Window.partitionBy("of").orderBy("draw"))
    return (
        parts.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("times", F.floor(rate))
        .withColumn("nearer", taken - F.col("size") / 2 < F.col("target") - F.col("times") * F.col("source_size"))
        .groupBy("of", "source_size", "target", "times")
        .agg(F.coalesce(F.max(F.when(F.col("nearer"), F.col("draw") + 1)), F.lit(0)).alias("below"))
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Every document with the number of copies that the mix takes of it.

    A source's repetition rate is its target over its words.  Each document is taken
    floor(rate) times, and once more with a probability of the rate's fraction, drawn from a
    hash of its id, its text and the seed: reruns agree, and no document is taken more than
    ceil(``most``) times.  Independent draws would leave a small source far from its target.  So
    the draw below which a document is taken again isn't the fraction itself, but the one at
    which the source's words come nearest to the target (see ``last_draws``).

    Returns the columns of ``docs`` in the struct ``doc``, with ``size``, ``source_size``,
    ``target`` and ``copies``.  Texts without words and null texts have size 0 and follow
    their source's rate.  Null is a source of its own.  Rows of one id and text share their
    draw.  A source without words has a target and rate of 0.
    """
    sized = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
        docs[id_col].alias("id"),
        docs[source_col].alias("source"),
        word_count(docs[text_col]).alias("size"),
        F.pmod(F.xxhash64(docs[id_col], docs[text_col], F.lit(seed)), F.lit(DRAWS)).alias("draw"),
    )
    parts = materialize(sized.groupBy("source", "draw").agg(F.sum("size").alias("size")), "source-parts")
    sources = parts.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = materialize(last_draws(parts, source_targets(sources, weights, share, most)), "source-rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    copies = F.col("times") + (F.col("draw") < F.col("below")).cast("long")
    return sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc", "id", "size", "source_size", "target", copies.alias("copies")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    taken = mix_sources(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
