"""Pack tokenised documents into sequences of fixed length with a grouping genetic algorithm."""

from __future__ import annotations

import os
import string
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.session import materialize

CAPACITY = 2048
SHARD_PIECES = 2048  # pieces that one population packs
ISLANDS = 3
EPOCHS = 2  # elites migrate between epochs
GENERATIONS = 12
POPULATION = 5
CACHE_BYTES = 60 << 20
# Marks that end a word are coded apart from it.  An apostrophe may belong to the letters after
# it, and the last two may end a special token.
MARKS = string.punctuation.translate(str.maketrans("", "", "'|>")).encode()
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path if os.path.exists(path) else SparkFiles.get(os.path.basename(path)))


def stem_and_marks(word: bytes) -> tuple[bytes, bytes]:
    """A word without the marks at its end, and these; a word that has no letter or digit before them stays whole."""
    stem = word.rstrip(MARKS)
    return (stem, word[len(stem) :]) if stem[-1:].isalnum() else (word, b"")


class WordIds:
    """Token ids of texts, as little-endian 32-bit bytes, with the ids of known words kept.

    Only for vocabularies that lower-case, drop white space and join neither words over it nor
    letters with marks, so that a text's ids are those of its words' parts in a row.  Frequent
    words come early, so once ``CACHE_BYTES`` are full, what is kept stays, and further words
    are coded where they occur.
    """

    def __init__(self, path: str):
        # Spark runs a worker on every core; threads inside them would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known, self.size = _tokenizer(path), {b"": b""}, 0
        self.model = self.tokenizer.model

    def code(self, part: bytes) -> bytes:
        if part.isalpha() and part.islower():  # only a-z: nothing to normalise or to split
            ids = [token.id for token in self.model.tokenize(part.decode())]
        else:
            ids = self.tokenizer.encode(part.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: bytes) -> bytes:
        # Lower-casing before a combining mark (U+0300 to U+033F) is composed can change what it
        # composes to, and special tokens are told by case.
        if b"\xcc" not in text and b"<|" not in text:
            text = text.lower()
        words, known = text.split(), self.known
        new = {word: stem_and_marks(word) for word in set(words).difference(known)}
        if not new:
            return b"".join([known[word] for word in words])
        fresh = {part: self.code(part) for part in {part for pair in new.values() for part in pair}.difference(known)}
        ids_of = lambda part: known[part] if part in known else fresh[part]
        fresh |= {word: ids_of(stem) + ids_of(marks) for word, (stem, marks) in new.items() if marks}
        ids = b"".join([known[word] if word in known else fresh[word] for word in words])
        if self.size < CACHE_BYTES:
            known.update(fresh)
            self.size += sum(len(word) + len(code) + 150 for word, code in fresh.items())
        return ids


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The coder of this Python worker, which keeps its words from task to task."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document, add ``end_id``, and cut it into pieces of ``CAPACITY`` tokens.

    Only documents over that length are cut; their last piece may be shorter.  Null and empty
    texts are the end token alone.  ``tokenizer`` is a file that executors see by the same
    path, or that was given to them with ``SparkContext.addFile``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = ids_of(text.as_buffer().to_pybytes() if text.is_valid else b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * CAPACITY)):
                    part = ids[at : at + 4 * CAPACITY]
                    rows.append((number, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(cut, PIECES)


def best_fit(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Put the pieces of bin -1, longest first, where they leave the least room."""
    bins = bins.copy()
    fill = np.bincount(bins[bins >= 0], lengths[bins >= 0]).astype(int)
    room = sorted((CAPACITY - f, k) for k, f in enumerate(fill.tolist()) if f)
    used, items = len(fill), np.flatnonzero(bins < 0)
    for item in items[np.argsort(-lengths[items], kind="stable")].tolist():
        length = int(lengths[item])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, k = room.pop(at)
        else:
            free, k, used = CAPACITY, used, used + 1
        bins[item] = k
        if free > length:
            insort(room, (free - length, k))
    return np.unique(bins, return_inverse=True)[1]


def fitness(bins: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better; among equals, the packing whose room is gathered in few bins."""
    fill = np.bincount(bins, lengths) / CAPACITY
    return -len(fill), float((fill**2).sum())


def crossover(mother: np.ndarray, father: np.ndarray, lengths: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Inject whole well-filled bins of the father into the mother's packing.

    Her bins that hold any of the same pieces are dissolved, and their other pieces go back
    by best fit.
    """
    fill = np.bincount(father, lengths)
    chosen = (fill >= np.median(fill)) & (rng.random(len(fill)) < rng.uniform(0.1, 0.9))
    injected = chosen[father]
    dissolved = np.zeros(mother.max() + 1, bool)
    dissolved[mother[injected]] = True
    child = np.where(injected, father + len(dissolved), np.where(dissolved[mother], -1, mother))
    return best_fit(child, lengths)


def evolve(lengths: np.ndarray, elites: list[np.ndarray], seed: int) -> np.ndarray:
    """The best packing that an island finds in one epoch, from its elites or from none."""
    rng = np.random.default_rng(seed)
    rank = lambda bins: fitness(bins, lengths)
    fewest = -(-int(lengths.sum()) // CAPACITY)
    everyone = list(elites) or [best_fit(np.full(len(lengths), -1), lengths)]
    for _ in range(GENERATIONS):
        everyone = sorted(everyone, key=rank, reverse=True)[:POPULATION]
        if everyone[0].max(initial=-1) + 1 <= fewest:
            break
        while len(everyone) < POPULATION:  # a random half first, then the rest around it
            some = rng.random(len(lengths)) < 0.5
            bins = np.full(len(lengths), -1)
            bins[some] = best_fit(bins[some], lengths[some])
            everyone.append(best_fit(bins, lengths))
        mother, father = rng.choice(len(everyone), 2, replace=False)
        everyone.append(crossover(everyone[mother], everyone[father], lengths, rng))
    return max(everyone, key=rank)


def pack(pieces: DataFrame) -> DataFrame:
    """Give every piece a sequence and a place in it: ``row``, ``sequence_id``, ``offset``.

    ``pieces`` has a unique ``row`` and a ``length`` under ``CAPACITY``.  Pieces are dealt by
    hash into shards of about ``SHARD_PIECES``, so that a population never grows with the
    corpus and a shard leaves at most its last sequence ill filled.  Each shard is evolved on
    several islands at once; after an epoch every island also gets its neighbour's elite.  A
    sequence is named after the smallest ``row`` in it.
    """
    shards = max(1, round(pieces.count() / SHARD_PIECES))
    tasks = max(pieces.sparkSession.sparkContext.defaultParallelism, shards * ISLANDS // 8)
    items = F.sort_array(F.collect_list(F.struct("row", F.col("length").cast("int").alias("length"))))
    state = (
        pieces.groupBy(F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"))
        .agg(items.alias("items"))
        .select(
            "shard",
            F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
            F.col("items.row").alias("rows"),
            F.col("items.length").alias("lengths"),
            F.array().cast("array<array<int>>").alias("elites"),
        )
        .repartition(tasks, "shard", "island")
    )
    for epoch in range(EPOCHS):

        def step(frames: Iterator, epoch: int = epoch) -> Iterator:
            for frame in frames:
                best, score = [], []
                for shard, island, lengths, elites in zip(frame.shard, frame.island, frame.lengths, frame.elites, strict=True):
                    lengths = np.asarray(lengths, np.int64)
                    own = evolve(lengths, [np.asarray(e, np.int64) for e in elites], hash((shard, island, epoch)) % 2**32)
                    best.append(own.astype(np.int32))
                    score.append(fitness(own, lengths))
                yield frame[["shard", "island", "rows", "lengths"]].assign(
                    elite=best, fewer=[s[0] for s in score], fuller=[s[1] for s in score]
                )

        state = state.mapInPandas(
            step, "shard long, island int, rows array<long>, lengths array<int>, elite array<int>, fewer int, fuller double"
        )
        if epoch < EPOCHS - 1:
            neighbours = F.array("island", ((F.col("island") + 1) % ISLANDS).cast("int"))
            state = (
                state.select("shard", F.explode(neighbours).alias("island"), "rows", "lengths", "elite")
                .repartition(tasks, "shard", "island")
                .groupBy("shard", "island")
                .agg(F.first("rows").alias("rows"), F.first("lengths").alias("lengths"), F.collect_list("elite").alias("elites"))
            )

    def places(frames: Iterator) -> Iterator:
        import pandas as pd

        for frame in frames:
            for rows, lengths, bins in zip(frame.rows, frame.lengths, frame.elite, strict=True):
                order = np.argsort(bins, kind="stable")
                bins, rows, lengths = bins[order], rows[order], lengths[order].astype(np.int64)
                first = np.flatnonzero(np.diff(bins, prepend=-1))
                group = np.cumsum(np.diff(bins, prepend=-1) != 0) - 1
                before = np.cumsum(lengths) - lengths
                yield pd.DataFrame({"row": rows, "sequence_id": rows[first][group], "offset": before - before[first][group]})

    best = F.max_by(F.struct("rows", "lengths", "elite"), F.struct("fewer", "fuller", "island")).alias("best")
    return state.groupBy("shard").agg(best).select("best.*").mapInPandas(places, "row long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents with their sequence and place, as few sequences as can be found.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``; offsets of a sequence are gapless from 0.  A piece of full length is a sequence
    of its own.  Rows that repeat a document are packed as often as they occur.  Other columns
    are ignored; an empty table gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer, end_id, id_col, text_col)
    pieces = materialize(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    placed = pack(pieces.where(F.col("length") < CAPACITY).select("row", "length"))
    return pieces.join(placed, "row", "left").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.coalesce("sequence_id", "row").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"),
    )
