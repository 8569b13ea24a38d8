"""Rank all documents for each item of a query set by the item's terms, without an index.

An Aho-Corasick automaton of all terms reads every text once and counts each term where it
stands between word borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallystream.llm.exact_dedup import folded
from tallystream.llm.words import LETTERS_AND_DIGITS, LOWER, blocks

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERMS_PER_SCAN = 200_000  # terms of items in one automaton, which takes some 100 MB then
MOST_WAITING = 1_000_000  # scores that a task gathers before it sorts out the highest
BORDERED = np.where(LETTERS_AND_DIGITS, LOWER, 32).astype(np.uint8).tobytes()  # other characters become spaces


def term_automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Finds each of ``terms`` between spaces and gives its number."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    return automaton


def term_counts(texts: pa.Array, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each text with terms of any kind: its row, how many it has, which of the automaton's, and how often."""
    for block in blocks(texts, LETTERS_AND_DIGITS):
        data, sizes = block.data.tobytes().translate(BORDERED), np.diff(block.bounds)
        for k in np.flatnonzero(sizes):
            text = data[block.offsets[k] : block.offsets[k + 1]].decode()
            found = np.fromiter(map(itemgetter(1), automaton.iter(f" {text} ")), np.int64)
            yield block.first + k, int(sizes[k]), *np.unique(found, return_counts=True)


def _best(items: np.ndarray, scores: np.ndarray, rows: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` highest scores of each item, equal ones by row; sorted by item."""
    order = np.lexsort((rows, -scores, items))
    place = np.arange(len(order)) - np.searchsorted(items[order], items[order])
    return order[place < top]


def _search(texts: DataFrame, links: list, item_type: DataType, top: int) -> DataFrame:
    """The ``top`` documents of each task for each item; ``links`` are pairs of an item and one of its terms."""
    names = list(dict.fromkeys(item for item, _ in links))
    item_names = pa.array(names, to_arrow_type(item_type))
    terms = sorted({term for _, term in links})
    item_number = {name: k for k, name in enumerate(names)}
    term_number = {term: k for k, term in enumerate(terms)}
    pairs = np.array(sorted((term_number[term], item_number[item]) for item, term in links), np.int64)
    items_of, first = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = term_automaton(terms)
        total = np.zeros(len(terms) + 2, np.int64)  # documents by term, all documents, all terms of documents
        for batch in batches:
            for _, size, found, _ in term_counts(batch.column(0), automaton):
                total[found] += 1
                total[-2:] += 1, size
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"number": used, "n": total[used]})

    holding = np.zeros(len(terms) + 2, np.int64)
    for number, n in texts.select("text").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n")).collect():
        holding[number] = n
    n_docs, n_terms = int(holding[-2]), int(holding[-1])
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding[:-2] + 1))).astype(np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = term_automaton(terms)
        kept = np.zeros((3, 0), np.int64)  # item, score and document of the best so far
        least = np.ones(len(names), np.int64)  # what a document must score to be among them

        def merge(*parts: np.ndarray) -> np.ndarray:
            items, scores, ids = both = np.concatenate(parts, axis=1)
            best = both[:, _best(items, scores, ids, top)]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(names)) == top)
            least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
            return best

        for batch in batches:
            batch_ids, new, size_of_new = batch.column(0).to_numpy(), [], 0
            for row, size, found, times in term_counts(batch.column(1), automaton):
                length = 10 + 90 * size * n_docs // n_terms
                values = weights[found] * (1_000_000_000 * times // (1000 * times + 8 * length))
                own = first[found + 1] - first[found]
                at = np.arange(own.sum()) + np.repeat(first[found] - (own.cumsum() - own), own)
                total = np.zeros(len(names), np.int64)
                np.add.at(total, items_of[at], np.repeat(values, own))
                high = np.flatnonzero(total >= least)
                new.append(np.stack([high, total[high], np.full(len(high), batch_ids[row])]))
                size_of_new += len(high)
                if size_of_new > MOST_WAITING:
                    kept, new, size_of_new = merge(kept, *new), [], 0
            kept = merge(kept, *new)
        yield pa.RecordBatch.from_arrays([item_names.take(pa.array(kept[0])), *map(pa.array, kept[1:])], ["item", "score", "id"])

    return texts.where("id IS NOT NULL").mapInArrow(rank, f"item {item_type.simpleString()}, score long, id long")


def ranked_documents(
    docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``top`` documents for each item: its id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, lower-cased in A-Z.  An item's
    distinct terms add to a document's score by their rarity and, with falling returns, by how
    often the document has them; long documents need more.  Documents without any of the terms
    aren't ranked, and equal scores rank by id.

    The automaton holds ``TERMS_PER_SCAN`` terms; more items take further scans, each of some
    items against all documents.  Each task passes on ``top`` documents for each item at most.

    Null and empty texts have no terms.  Items that share an id count as one, with the terms of
    all.  A document without an id counts in the statistics but can't be named in a result.  Rows
    that repeat an id are ranked each on its own.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    terms = F.explode(F.array_distinct(F.regexp_extract_all(folded(F.col(item_text_col)), F.lit(TERM), 0)))
    links = items.select(F.col(item_col).alias("item"), terms.alias("term")).distinct()
    item_type = items.schema[item_col].dataType
    scans = -(-links.count() // TERMS_PER_SCAN)
    found = docs.sparkSession.createDataFrame([], f"item {item_type.simpleString()}, score long, id long")
    for scan in range(scans):
        part = links.where(F.pmod(F.xxhash64("item"), F.lit(scans)) == scan).collect()
        if part:
            found = found.union(_search(texts, part, item_type, top))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"
    )
