"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.grouping import linked_groups, rows_of
from tallystream.llm.words import blocks, mix, shingle_sets
from tallystream.session import materialize

SIMILARITY = 75  # percent of the union that two shingle sets share
COLLECTIONS = 12  # of WIDTH hashes; every two collections form the key of one of 66 tables
WIDTH = 2
# Pairs that agree in fewer of the 24 hashes aren't compared.  At a similarity of 0.75 that
# happens once in 20,000 pairs.
LEAST_AGREEING = 9

SKETCH_WORDS = 8  # 64 bits each

_FACTORS = np.random.default_rng(75).integers(1, 2**63, COLLECTIONS * WIDTH, dtype=np.uint64) | np.uint64(1)
_SEEDS = np.random.default_rng(76).integers(1, 2**63, 2, dtype=np.uint64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and minimum hashes of each document's set of shingles."""
    names = ["id", "n_shingles", "digest_a", "digest_b", "minima"]
    for batch in batches:
        for block in blocks(batch.column(1)):
            sets = list(shingle_sets(block))
            sizes = np.array([len(s) for s in sets], np.int64)
            full, every = sizes > 0, np.concatenate(sets)
            starts = (sizes.cumsum() - sizes)[full]
            digests = np.zeros((2, len(sets)), np.uint64)
            minima = np.zeros((len(sets), len(_FACTORS)), np.uint32)
            if len(every):
                for k, seed in enumerate(_SEEDS):
                    digests[k, full] = np.add.reduceat(mix(every ^ seed), starts)
                for k, factor in enumerate(_FACTORS):
                    minima[full, k] = np.minimum.reduceat(every * factor, starts) >> np.uint64(32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, block.n_texts),
                    pa.array(sizes),
                    *(pa.array(d.view(np.int64)) for d in digests),
                    pa.FixedSizeListArray.from_arrays(pa.array(minima.view(np.int32).ravel()), len(_FACTORS)).cast(pa.list_(pa.int32())),
                ],
                names,
            )


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of 512 parts of a set: whether the part has an odd number of shingles.

    Each shingle that only one of two sets has changes one bit, so the sketches differ in no more
    bits than the sets do in shingles.
    """
    bits = np.bincount((mix(shingles) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            sets = list(shingle_sets(block))
            ids = batch.column(0).slice(block.first, block.n_texts)
            columns = ([x.view(np.int64) for x in rows] for rows in (sets, map(parity_sketch, sets)))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.list_(pa.int64())) for c in columns)], ["id", "shingles", "sketch"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Words are lower-cased in A-Z; a document is the set of its distinct 5-word shingles (its
    whole word sequence, if shorter).  Two documents are linked when their sets share at least
    ``SIMILARITY`` percent of their union, and groups are the connected ones.

    Tensored banding computes 12 small collections of 2 MinHash values and keys a table by
    every two of them: 66 tables of 4 values come from 24 hashes instead of 264.  Pairs at the
    threshold meet in some table with a probability of 0.9992, and closer ones more surely.
    Documents with equal sets are one item from the start, so copies cost no comparisons.

    Returns the id, ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept``.
    Documents without words or text have no shingles and stay alone.  Rows that repeat an id
    get equal results, and a null id gets a null ``kept``.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = materialize(
        texts.mapInArrow(_signatures, "id long, n_shingles long, digest_a long, digest_b long, minima array<int>"), "signatures"
    )
    same = ["n_shingles", "digest_a", "digest_b"]
    classes = materialize(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("class_id")), "classes")
    items = signed.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi").select("id", "minima").dropDuplicates(["id"])
    items = materialize(items, "class-signatures")

    collection = [F.xxhash64(*(F.col("minima")[WIDTH * k + j] for j in range(WIDTH))).alias(f"c{k}") for k in range(COLLECTIONS)]
    tables = [F.xxhash64(f"c{i}", f"c{j}", F.lit(COLLECTIONS * i + j)) for i, j in combinations(range(COLLECTIONS), 2)]
    keys = items.select("id", *collection).select(F.explode(F.array(*tables)).alias("key"), "id")

    stored: list[DataFrame] = []

    def traits(ids: DataFrame) -> DataFrame:
        sets = texts.mapInArrow(_sets, "id long, shingles array<long>, sketch array<long>")
        stored.append(materialize(rows_of(sets, "id", ids).dropDuplicates(["id"]), "shingle-sets"))
        words = (F.col("sketch")[k].alias(f"w{k}") for k in range(SKETCH_WORDS))
        return stored[0].select("id", F.struct(F.size("shingles").alias("size"), *words).alias("traits"))

    def may_link(one: Column, two: Column) -> Column:
        # Sets of a similarity of s differ in (1 - s) / (1 + s) of the sum of their sizes.
        differing = sum(F.bit_count(one[f"w{k}"].bitwiseXOR(two[f"w{k}"])) for k in range(SKETCH_WORDS))
        return (100 + SIMILARITY) * differing <= (100 - SIMILARITY) * (one["size"] + two["size"])

    def verify(pairs: DataFrame) -> DataFrame:
        side = lambda name, table, column: table.select(F.col("id").alias(name), F.col(column).alias(f"{column}_{name}"))
        agreeing = F.aggregate(F.zip_with("minima_a", "minima_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
        likely = pairs.join(side("a", items, "minima"), "a").join(side("b", items, "minima"), "b").where(agreeing >= LEAST_AGREEING)
        both = F.size(F.array_intersect("shingles_a", "shingles_b"))
        return (
            likely.select("a", "b")
            .join(side("a", stored[0], "shingles"), "a")
            .join(side("b", stored[0], "shingles"), "b")
            .where(100 * both >= SIMILARITY * (F.size("shingles_a") + F.size("shingles_b") - both))
            .select("a", "b")
        )

    groups = linked_groups(keys, traits, may_link, verify).withColumnRenamed("id", "class_id")
    classes = classes.join(groups, "class_id", "left").select(*same, F.coalesce("component", "class_id").alias("component"))
    component = F.coalesce("component", "id")
    return signed.drop("minima").join(classes, same, "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    Documents without an id are compared too, each as one of its own; one with an id stays
    before them.
    """
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    columns = (row, docs[id_col].cast("long").alias("key"), docs[text_col].alias("text"))
    # Keys are written, so that each reading finds the same; they are larger than usual ids.
    own_key = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 2) + F.lit(1 << 62)
    nameless = materialize(docs.where(docs[id_col].isNull()).select(row, own_key.alias("key"), docs[text_col].alias("text")), "documents-without-id")
    keyed = docs.where(docs[id_col].isNotNull()).select(*columns).union(nameless)
    kept = materialize(near_duplicates(keyed, "key", "text").where("kept").select("key").distinct(), "kept-ids")
    return rows_of(keyed, "key", kept).select("row.*")
