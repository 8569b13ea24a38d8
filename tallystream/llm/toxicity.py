"""Toxicity by the nearest labelled examples, found exactly over all of their terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.labelled import labelled_sample
from tallystream.llm.words import Block, blocks
from tallystream.session import materialize

EXAMPLES = 12_000  # labelled documents to learn from, at most
STEM_BYTES = 4
FREQUENT = 24  # terms in one of so many examples make a matrix, the others have postings
TEXTS_AT_ONCE = 256
FEW_TEXTS = 8
NEIGHBOURS = 15
CALIBRATION = 2000  # examples that are judged by the others, at most
PRIOR_WEIGHT = 0.2  # similarity that the share of toxic examples counts for in every vote


def text_terms(block: Block) -> np.ndarray:
    """Two terms for each word: the word, and its first bytes."""
    stems = np.minimum(block.ends, block.starts + STEM_BYTES)
    return np.stack([block.hashes(), ~block.span_hashes(block.starts, stems)], axis=1)


def _term_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts each term occurs."""
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for block in blocks(batch.column(0)):
            found = text_terms(block)
            text = np.repeat(block.text_of_word, 2)
            order = np.lexsort((found.ravel(), text))
            terms, text = found.ravel()[order], text[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
            terms, toxic = terms[new], labels[block.first + text[new]]
            distinct, where = np.unique(terms, return_inverse=True)
            counts = [np.bincount(where, mark, len(distinct)).astype(np.int64) for mark in (1 - toxic, toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *map(pa.array, counts)], ["term", "clean", "toxic"])


def term_counts(block: Block, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, number in the sorted ``terms`` and count of each of these terms in each text."""
    found = text_terms(block)
    # Looking sorted terms up, each once, stays in the processor's cache.
    distinct, which = np.unique(found, return_inverse=True)
    at = np.minimum(np.searchsorted(terms, distinct), len(terms) - 1)
    at = np.where(terms[at] == distinct, at, -1)[which.reshape(found.shape)]
    word, column = np.nonzero(at >= 0)
    code, count = np.unique(block.text_of_word[word] * len(terms) + at[word, column], return_counts=True)
    return code // len(terms), code % len(terms), count


class ExampleIndex:
    """Weights of all terms of the examples, to compare texts with every example at once."""

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, n_examples: int, n_terms: int):
        self.n_examples = n_examples
        frequent = np.bincount(term, minlength=n_terms) * FREQUENT >= n_examples
        self.row = np.where(frequent, frequent.cumsum() - 1, -1)
        own = frequent[term]
        self.matrix = np.zeros((frequent.sum(), n_examples), np.float32)
        self.matrix[self.row[term[own]], example[own]] = weight[own]
        example, term, weight = example[~own], term[~own], weight[~own]
        order = np.argsort(term, kind="stable")
        self.examples, self.weights = example[order], weight[order]
        self.starts = np.append(0, np.bincount(term, minlength=n_terms).cumsum())

    def nearest(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, n_texts: int, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, the up to ``k`` examples of largest positive cosine and these cosines.

        ``text`` is sorted; which of equally near examples are taken is open.
        """
        for first in range(0, n_texts, TEXTS_AT_ONCE):
            n = min(TEXTS_AT_ONCE, n_texts - first)
            part = slice(*np.searchsorted(text, [first, first + n]))
            texts, terms, weights = text[part] - first, term[part], weight[part]
            rows = self.row[terms]
            frequent = rows >= 0
            own = np.zeros((n, len(self.matrix)), np.float32)
            own[texts[frequent], rows[frequent]] = weights[frequent]
            cosines = own @ self.matrix
            texts, terms, weights = texts[~frequent], terms[~frequent], weights[~frequent]
            for start in range(0, n, FEW_TEXTS):  # few enough for the processor's cache
                few = slice(*np.searchsorted(texts, [start, start + FEW_TEXTS]))
                sizes = self.starts[terms[few] + 1] - self.starts[terms[few]]
                at = np.arange(sizes.sum()) + np.repeat(self.starts[terms[few]] - (sizes.cumsum() - sizes), sizes)
                pairs = np.repeat((texts[few] - start) * self.n_examples, sizes) + self.examples[at]
                part = cosines[start : start + FEW_TEXTS]
                part += np.bincount(pairs, np.repeat(weights[few], sizes) * self.weights[at], part.size).reshape(part.shape)
            most = min(k, self.n_examples)
            best = np.argpartition(cosines, self.n_examples - most, axis=1)[:, -most:]
            for ids, row in zip(best, cosines, strict=True):
                ids = ids[np.argsort(-row[ids], kind="stable")]
                ids = ids[row[ids] > 0]
                yield ids, row[ids]


def tells_labels(clean: np.ndarray, toxic: np.ndarray, clean_n: int, toxic_n: int) -> np.ndarray:
    """By how many standard deviations each term's toxic texts differ from their expected number.

    One text less is counted, so that a term of a single text tells nothing.
    """
    share = toxic_n / max(1, clean_n + toxic_n)
    both = clean + toxic
    spread = np.sqrt(both * share * (1 - share) * (1 - both / (clean_n + toxic_n + 1)))
    return np.maximum(0, np.abs(toxic - share * both) - 1) / np.maximum(spread, 1e-9)


def best_cut(votes: np.ndarray, marks: np.ndarray) -> float:
    """The vote that tells marked examples from others with the fewest errors, amid the gap."""
    order = np.argsort(votes, kind="stable")
    votes, marks = votes[order], marks[order]
    edges = np.concatenate([[0.0], votes, [1.0]])
    errors = np.append(0, marks.cumsum()) + np.append((1 - marks)[::-1].cumsum()[::-1], 0)
    gaps = np.where(np.diff(edges) > 0, errors, np.inf)
    best = np.flatnonzero(gaps == gaps.min())
    widest = best[np.argmax(np.diff(edges)[best])]
    return float(np.clip((edges[widest] + edges[widest + 1]) / 2, 0.05, 0.95))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic"
) -> DataFrame:
    """Score every document from 0 to 1 by the labels of its nearest examples.

    At most ``EXAMPLES`` labelled rows for which ``learn`` holds are the examples.  All their words
    and word beginnings make the vector space; document frequencies come from all texts, and
    terms that tell the labels apart weigh more.  The nearest examples by exact cosine of these
    TF-IDF weights vote with their similarity, against a small weight for the share of toxic
    examples.  Votes are scaled so that 0.5 is the cut that best tells
    the examples apart when the others judge them.

    Returns the id, ``score`` and ``evidence``: similarity and label of the three nearest
    examples.  Null and empty texts, and those without a word of any example, get the share of
    toxic examples among empty ones.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    sample = labelled_sample(docs.withColumnRenamed(text_col, "text"), labels, label, learn, EXAMPLES, id_col)
    sample = materialize(sample, "labelled-texts")
    totals = dict(sample.groupBy("label").count().collect())
    clean_n, toxic_n = totals.get(0, 0), totals.get(1, 0)
    found = sample.mapInArrow(_term_labels, "term long, clean long, toxic long").groupBy("term")
    found = found.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    terms, clean, toxic = (found[c].to_numpy() for c in ("term", "clean", "toxic"))
    order = np.argsort(terms.view(np.uint64))
    telling = tells_labels(clean[order], toxic[order], clean_n, toxic_n)
    terms = terms[order].view(np.uint64)
    if not len(terms):
        terms, telling = np.zeros(1, np.uint64), np.zeros(1)
    del found, clean, toxic, order  # as large as the terms, which are needed to the end

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                found += np.bincount(term_counts(block, terms)[1], minlength=len(terms))
                rows += block.n_texts
        found = np.append(found, rows)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["term", "n"])

    summed = texts.select("text").mapInArrow(document_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(terms) + 1)
    counts[summed["term"].to_numpy()] = summed["n"].to_numpy()
    worth = (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1) * (1 + telling)
    del summed, counts, telling

    def vectors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and weight of all terms of the texts; each text's weights have the norm 1."""
        text, term, count = term_counts(block, terms)
        weight = (1 + np.log(count)) * worth[term]
        norms = np.sqrt(np.bincount(text, weight**2, block.n_texts))
        return text, term, (weight / norms[text]).astype(np.float32)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                text, term, weight = vectors(block)
                cuts = pa.array(np.searchsorted(text, np.arange(block.n_texts + 1)), pa.int32())
                columns = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (term.astype(np.int32), weight)]
                yield pa.RecordBatch.from_arrays([*columns, batch.column(1).slice(block.first, block.n_texts)], ["terms", "weights", "label"])

    rows = sample.mapInArrow(examples, "terms array<int>, weights array<float>, label int").toArrow().combine_chunks()
    sizes = pc.list_value_length(rows["terms"]).to_numpy()
    labels_found = rows["label"].to_numpy()
    plain, marks = labels_found[sizes == 0], labels_found[sizes > 0].astype(float)
    sizes = sizes[sizes > 0]
    postings = (
        np.repeat(np.arange(len(marks), dtype=np.int32), sizes),
        pc.list_flatten(rows["terms"]).to_numpy(),
        pc.list_flatten(rows["weights"]).to_numpy(),
    )
    prior = toxic_n / max(1, toxic_n + clean_n)
    unlike = (plain.sum() + prior) / (len(plain) + 1)

    def vote(ids: np.ndarray, near: np.ndarray) -> float:
        return float(((near * marks[ids]).sum() + PRIOR_WEIGHT * prior) / (near.sum() + PRIOR_WEIGHT))

    cut = 0.5
    if len(marks):
        judged = np.arange(0, len(marks), 1 + len(marks) // CALIBRATION)
        place = np.full(len(marks), -1)
        place[judged] = np.arange(len(judged))
        own = place[postings[0]] >= 0
        index = ExampleIndex(*postings, len(marks), len(terms))
        near = index.nearest(place[postings[0][own]], postings[1][own], postings[2][own], len(judged), NEIGHBOURS + 1)
        votes = [vote(ids[ids != k], cosines[ids != k]) for k, (ids, cosines) in zip(judged, near, strict=True)]
        cut = best_cut(np.array(votes), marks[judged])
        del index

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ExampleIndex(*postings, len(marks), len(terms)) if len(marks) else None
        nothing = np.zeros(0, int), np.zeros(0)
        for batch in batches:
            for block in blocks(batch.column(1)):
                scores, evidence = [], []
                found = index.nearest(*vectors(block), block.n_texts, NEIGHBOURS) if index else [nothing] * block.n_texts
                for ids, near in found:
                    votes = vote(ids, near) if len(near) else unlike
                    scores.append(float(np.interp(votes, [0, cut, 1], [0, 0.5, 1])))
                    evidence.append([{"similarity": float(s), "label": int(marks[i])} for i, s in zip(ids[:3], near[:3], strict=True)])
                ids = batch.column(0).slice(block.first, block.n_texts)
                kind = pa.list_(pa.struct([("similarity", pa.float64()), ("label", pa.int32())]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(scores, pa.float64()), pa.array(evidence, kind)], [id_col, "score", "evidence"])

    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(score, f"`{id_col}` {kind}, score double, evidence array<struct<similarity: double, label: int>>")
