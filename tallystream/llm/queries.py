"""Named queries ``(spark, data_dir) -> DataFrame`` over the ``documents`` table and its labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallystream.llm.exact_dedup import exact_duplicates
from tallystream.llm.importance import importance_draw
from tallystream.llm.labelled import fold
from tallystream.llm.lexical_search import ranked_documents
from tallystream.llm.license_scan import license_notices
from tallystream.llm.mixing import mix_sources
from tallystream.llm.near_dedup import near_duplicates
from tallystream.llm.packing import pack_documents
from tallystream.llm.quality_knn import quality_scores
from tallystream.llm.quality_rules import quality_report
from tallystream.llm.toxicity import toxicity_scores


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the row that stays of all equal texts and the size of its group."""
    return exact_duplicates(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of every document, beside its source's target."""
    mix = mix_sources(_documents(spark, data_dir))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict of the rule cascade."""
    return quality_report(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces, packed into training sequences of 2048 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    return pack_documents(_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of near copies it belongs to and whether it is the one that stays."""
    return near_duplicates(_documents(spark, data_dir))


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out for evaluation."""
    held_out = fold("doc_id", 4) == 2
    scores = quality_scores(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with evidence; a fifth of the labels is held out."""
    held_out = fold("doc_id", 5) == 0
    scores = toxicity_scores(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted, "evidence")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document resembles the benchmark's texts, and its rank if it is drawn for that."""
    return importance_draw(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    return ranked_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names, where the common phrases stand, and how sure the surest notice is."""
    notices = license_notices(_documents(spark, data_dir))
    phrases = F.filter("notices", lambda n: n["phrase"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda n: n["label"]))), ",")
    return notices.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda n: n["start"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda n: n["start"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["certainty"])), F.lit(0.0)).alias("score"),
    )
