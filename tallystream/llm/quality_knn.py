"""Text quality by nearest-neighbour voting in a latent semantic space of spelling patterns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.labelled import labelled_sample
from tallystream.llm.quality_rules import repeated_lines, repeated_words, word_counts
from tallystream.llm.words import Block, blocks
from tallystream.session import materialize

EXAMPLES = 4000  # labelled documents to vote, at most
DIMENSIONS = 32
NEIGHBOURS = 25

# Terms are pairs of neighbouring characters by kind: each small letter and mark is a kind of
# its own; capitals, digits, white space, controls and bytes of other scripts are one kind each.
_KIND = np.full(256, 63)
_KIND[:33] = 0
_KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = np.arange(1, 33)
_KIND[48:58], _KIND[65:91], _KIND[97:123] = 33, 34, np.arange(35, 61)
_KIND[10] = 61
TERMS = 64 * 64 + 2  # the last two: words in repeated windows, and repeated lines


def term_shares(block: Block) -> np.ndarray:
    """Square roots of the share of each term in each text, so that length doesn't matter."""
    kinds = _KIND[block.data]
    text = np.repeat(np.arange(block.n_texts), np.diff(block.offsets))
    inside = text[1:] == text[:-1]
    code = (text[:-1] * TERMS + kinds[:-1] * 64 + kinds[1:])[inside]
    counts = np.bincount(code, minlength=block.n_texts * TERMS).reshape(-1, TERMS).astype(np.float32)
    counts /= np.maximum(1, counts.sum(1, keepdims=True))
    counts[:, -2] = repeated_words(block) / np.maximum(1, word_counts(block))
    counts[:, -1] = repeated_lines(block) / np.maximum(1, word_counts(block))
    return np.sqrt(counts)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, rows = np.zeros(TERMS, np.int64), 0
    for batch in batches:
        for block in blocks(batch.column(0)):
            found += (term_shares(block) > 0).sum(0)
            rows += block.n_texts
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(np.append(found, rows))], ["term", "n"])


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0)):
            rows = [row.tobytes() for row in term_shares(block).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1).slice(block.first, block.n_texts)], ["terms", "label"])


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))


def latent_axes(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration."""
    axes = np.random.default_rng(3).standard_normal((matrix.shape[1], dimensions + 8)).astype(np.float32)
    for _ in range(6):
        axes = np.linalg.qr(matrix.T @ (matrix @ axes))[0]
    left, _, _ = np.linalg.svd((matrix @ axes).T @ (matrix @ axes))
    return (axes @ left[:, :dimensions]).astype(np.float32)


def quality_scores(
    docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label: str = "quality"
) -> DataFrame:
    """Score every document from 0 to 1, higher where good neighbours are nearer.

    At most ``EXAMPLES`` labelled rows, of those for which ``learn`` holds, become latent
    semantic vectors: TF-IDF of spelling patterns, with document frequencies over all texts,
    projected on the leading singular vectors.  They are small enough to go to every task.
    Cosines of a block of documents with all examples are one exact matrix product; the
    ``NEIGHBOURS`` nearest vote with their similarity as weight.

    Returns the id and ``score``.  Null and empty texts have no terms and get the share of
    good examples, as does everything when no labels can be learned from.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    counts = dict(texts.select("text").mapInArrow(_document_counts, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    idf = np.log((1 + counts.get(TERMS, 0)) / (1 + np.array([counts.get(k, 0) for k in range(TERMS)]))).astype(np.float32) + 1
    examples = labelled_sample(docs.withColumnRenamed(text_col, "text"), labels, label, learn, EXAMPLES, id_col)
    rows = materialize(examples.mapInArrow(_example_terms, "terms binary, label int"), "labelled-terms").collect()
    marks = np.array([row.label for row in rows], np.float32)
    prior = float(marks.mean()) if rows else 0.5
    matrix = np.array([np.frombuffer(row.terms, np.float16) for row in rows], np.float32).reshape(-1, TERMS) * idf
    axes = latent_axes(unit(matrix), DIMENSIONS) if rows else np.zeros((TERMS, 1), np.float32)
    known = unit(matrix @ axes)
    near = min(NEIGHBOURS, len(rows))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                vectors = unit((term_shares(block) * idf) @ axes)
                scores = np.full(block.n_texts, prior)
                if near:
                    cosines = vectors @ known.T
                    best = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
                    weights = np.maximum(0, np.take_along_axis(cosines, best, 1)) ** 8
                    total = weights.sum(1)
                    votes = (weights * marks[best]).sum(1)
                    scores = np.where(total > 0, votes / np.maximum(total, 1e-30), prior)
                ids = batch.column(0).slice(block.first, block.n_texts)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.clip(scores, 0, 1).astype(float))], [id_col, "score"])

    return texts.mapInArrow(score, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
