"""Exact duplicates: the row that stays and the group size of every document."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folded(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32) -> DataFrame:
    """Find texts that are equal after lower-casing A-Z; the largest id of a group stays.

    Rows are combined in three steps, each by digest *and* full text: within a task, within
    one of ``salts`` parts of a digest's rows, and over the parts.  A text that makes up a
    third of the corpus so reaches no task as more than one row for each task before it.
    The groups of more than one row go back to their documents by digest and part, over the
    parts that occur (kept as bits of a long, so there are at most 63).

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the lower-cased text).  Null and empty texts form one group.  Rows
    that share an id and a text count separately and are all kept or all dropped.  Other
    columns of ``docs`` are ignored.  Two different texts of one SHA-256 digest stop the job.
    """
    text = folded(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("content"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int"))
    parts = (
        rows.groupBy("digest", "content", "salt")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    bit = F.expr("shiftleft(1L, salt)")
    occurring = F.filter(F.sequence(F.lit(0), F.lit(salts - 1)), lambda k: F.getbit("salts", k) == 1)
    groups = (
        parts.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.bit_or(bit).alias("salts"))
        .groupBy("digest")
        .agg(
            F.max("keep_id").alias("keep_id"),
            F.max("group_size").alias("group_size"),
            F.bit_or("salts").alias("salts"),
            F.count("*").alias("texts"),
        )
        .where("group_size > 1 OR texts > 1")
        .select(
            "digest",
            F.explode(occurring).alias("salt"),
            "keep_id",
            F.when(F.col("texts") == 1, F.col("group_size"))
            .otherwise(F.raise_error(F.lit("two different texts have one SHA-256 digest")).cast("long"))
            .alias("group_size"),
        )
    )
    keep = F.coalesce("keep_id", "id")
    return rows.select("id", "digest", "salt").join(groups, ["digest", "salt"], "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("kept_id")).distinct()
    return docs.join(kept, docs[id_col] == kept["kept_id"], "left_semi")
