"""A bounded sample of labelled documents for fitting the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``most`` labelled rows for which ``learn`` holds: ``text`` and ``label`` (0 or 1).

    Rows are chosen by a hash of their id, so a rerun learns the same.  The sample of labels is
    bounded and therefore broadcast; only its texts are read further.
    """
    chosen = (
        labels.where(learn & F.col(label).isNotNull())
        .select(F.col(id_col).alias("labelled_id"), F.col(label).cast("int").alias("label"))
        .dropDuplicates(["labelled_id"])
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(most)
    )
    texts = docs.select(F.col(id_col).alias("text_id"), "text")
    return texts.join(F.broadcast(chosen), F.col("text_id") == F.col("labelled_id")).select("text", "label")
