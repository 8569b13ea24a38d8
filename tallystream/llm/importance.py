"""Draw the documents that resemble a target corpus most, with noise that keeps the draw varied.

Importance resampling: each word run is hashed to a bucket, and a bucket gains as much as it is
more frequent in the target than in the documents.  A document weighs the mean gain of its runs.
Adding Gumbel noise to the weights and taking the highest sums draws documents without
replacement, in proportion to their importance.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.words import LETTERS_AND_DIGITS, LOWER, Block, blocks
from tallystream.session import materialize

BUCKETS = 10_000
LEAST_WORDS = 20
SHARE = 10  # percent of the eligible documents that are drawn


def features(block: Block, most_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length up to ``most_words``: CRC-32 of every run of words, and its text.

    The words of a run are lower-cased in A-Z and joined by one space.
    """
    data, text = LOWER[block.data].tobytes(), block.text_of_word
    words = [data[a:b] for a, b in zip(block.starts.tolist(), block.ends.tolist(), strict=True)]
    sums = [zlib.crc32(word) for word in words]
    yield np.array(sums, np.int64), text
    for size in range(2, most_words + 1):
        sums = [zlib.crc32(b" " + word, start) for start, word in zip(sums, words[size - 1 :])]
        whole = text[: len(sums)] == text[size - 1 :]
        yield np.array(sums, np.int64)[whole], text[: len(sums)][whole]


def bucket_counts(texts: DataFrame, buckets: int, most_words: int) -> np.ndarray:
    """Number of features of all texts of a one-column table in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0), LETTERS_AND_DIGITS):
                for sums, _ in features(block, most_words):
                    total += np.bincount(sums % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in rows.collect():  # at most a row for each bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and the corpus."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def score_at_rank(scores: DataFrame, rank: int, rows: int) -> int:
    """The ``rank``-th highest of the ``rows`` whole numbers in the one-column table ``scores``.

    A quantile sketch brackets it.  Exact counts outside the bracket show whether it is inside;
    if not, the bracket is widened.  Only the bracket's distinct values are sorted.
    """
    name, margin = scores.columns[0], 0.001
    while True:
        ends = [max(0.0, 1 - rank / rows - margin), min(1.0, 1 - rank / rows + margin)]
        low, high = scores.agg(F.percentile_approx(name, ends, 10_000)).first()[0]
        if margin >= 1:
            low, high = scores.agg(F.min(name), F.max(name)).first()
        above, below = scores.agg(F.count_if(F.col(name) > high), F.count_if(F.col(name) < low)).first()
        if above < rank <= rows - below:
            break
        margin *= 4
    # The values are logarithms in thousandths, so that even the widest bracket holds few different ones.
    for value, n in scores.where(F.col(name).between(low, high)).groupBy(name).count().orderBy(F.desc(name)).collect():
        above += n
        if above >= rank:
            return value
    raise AssertionError("the bracket holds the rank")


def importance_draw(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    share: int = SHARE,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    most_words: int = 1,
    seed: int = 2024,
) -> DataFrame:
    """Importance of every document for the texts of ``target``, and its rank if it is drawn.

    Words are runs of letters, digits and non-ASCII characters, lower-cased in A-Z; features are
    all runs of up to ``most_words`` words.  Returns the id, ``n_features``, ``weight`` (mean gain
    in thousandths, rounded down), ``score`` (weight and noise) and ``rank``, from 1.  Of the
    documents with at least ``least_words`` words, ``share`` percent are drawn: those with the
    highest scores, equal ones by id.  All others have a null rank.

    Null and empty texts have no features and a weight of 0.  Noise depends on the id and
    ``seed`` alone, so reruns agree; a null id counts as an empty one and comes last among equal
    scores.  Rows that repeat an id are drawn each on its own.  An empty target makes rare
    features gain.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    gains = bucket_gains(
        bucket_counts(texts.select("text"), buckets, most_words),
        bucket_counts(target.select(F.col(target_col).cast("string")), buckets, most_words),
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), LETTERS_AND_DIGITS):
                n, total = np.zeros((2, block.n_texts), np.int64)
                for sums, text in features(block, most_words):
                    n += np.bincount(text, minlength=block.n_texts)
                    np.add.at(total, text, gains[sums % buckets])
                columns = [np.diff(block.bounds), n, total // np.maximum(n, 1)]
                ids = batch.column(0).slice(block.first, block.n_texts)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["id", "n_words", "n_features", "weight"])

    id_type = docs.schema[id_col].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = texts.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise), "importance")

    eligible = scored.where(F.col("n_words") >= least_words)
    rows = eligible.count()
    drawn = share * rows // 100
    result = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    high = (F.col("n_words") >= least_words) & (F.col("score") >= score_at_rank(eligible.select("score"), drawn, rows))
    # A rank is the number of documents with higher scores and the place among those of the same score.
    counts = scored.where(high).groupBy("score").count()
    before = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("id"), "n_features", "weight"))
    rank = F.col("before") + place
    ranked = scored.where(high).join(counts.select("score", before.alias("before")), "score")
    return ranked.select(*result, F.when(rank <= drawn, rank).alias("rank")).union(
        scored.where(~high).select(*result, F.lit(None).cast("long").alias("rank"))
    )


def resampled_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The documents that ``importance_draw`` draws, with all their columns; their ids must be unique."""
    drawn = importance_draw(docs, target, id_col, **settings).where("rank IS NOT NULL").select(F.col(id_col).alias("drawn_id"))
    return docs.join(drawn, docs[id_col] == drawn["drawn_id"], "left_semi")
