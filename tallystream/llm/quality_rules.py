"""Quality rules as a short-circuit cascade: the rules that reject most per second run first."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.words import CHARACTERS, Block, blocks, mix, windows


def _bytes(chosen: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chosen.encode())] = True
    return table


SYMBOLS = _bytes("#*$%&|<>")
UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = UPPER | _bytes("abcdefghijklmnopqrstuvwxyz")


def repeated(keys: np.ndarray, first_too: bool) -> np.ndarray:
    """Which keys occur more than once; the first of each only if asked for."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:]] = same
    if first_too:
        found[order[:-1]] |= same
    return found


def word_counts(block: Block) -> np.ndarray:
    return np.diff(block.bounds)


def repeated_words(block: Block) -> np.ndarray:
    """Words that lie in 3-word windows found at least twice in their text."""
    keys, at = windows(block, block.hashes(lower=False), 3)
    at = at[repeated(mix(keys + block.text_of_word[at].astype(np.uint64)), first_too=True)]
    inside = np.zeros(len(block.starts), bool)
    for k in range(3):
        inside[at + k] = True
    return block.sums(inside)


def repeated_lines(block: Block) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    starts, ends, text = block.lines()
    full = np.searchsorted(block.starts, starts) < np.searchsorted(block.starts, ends)
    keys = block.span_hashes(starts[full], ends[full], lower=False)
    again = repeated(mix(keys + text[full].astype(np.uint64)), first_too=False)
    return np.bincount(text[full][again], minlength=block.n_texts)


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes a block of texts and says which of them the rule rejects."""

    name: str
    rejects: Callable[[Block], np.ndarray]


RULES = (
    Rule("few_words", lambda b: word_counts(b) < 50),
    Rule("repeated_words", lambda b: 100 * repeated_words(b) > 50 * word_counts(b)),
    Rule("symbols", lambda b: 100 * b.byte_sums(SYMBOLS) > 10 * word_counts(b)),
    Rule("capitals", lambda b: 100 * b.byte_sums(UPPER) > 40 * np.maximum(1, b.byte_sums(LETTERS))),
    Rule("repeated_lines", lambda b: 2 * repeated_lines(b) > 1 + b.byte_sums(_bytes("\n"))),
)


def rule_order(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = 5000) -> list[Rule]:
    """Order the rules by documents rejected per second, as measured on a random sample.

    The sample decides only the order, never a verdict: a document is rejected when any
    rule rejects it.  On an empty table the rules keep their order.
    """
    rows = docs.count()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                for number, rule in enumerate(rules):
                    began = time.thread_time()
                    rejected = int(rule.rejects(block).sum())
                    yield pa.RecordBatch.from_pydict(
                        {"rule": [number], "seconds": [time.thread_time() - began], "rejected": [rejected]}
                    )

    sample = docs.select(text_col).sample(min(1.0, sample_rows / max(1, rows)), seed=11)
    measured = (
        sample.mapInArrow(measure, "rule long, seconds double, rejected long")
        .groupBy("rule")
        .agg((F.sum("rejected") / F.sum(F.col("seconds") + 1e-9)).alias("gain"))
        .collect()  # a row for each rule
    )
    gain = {row["rule"]: row["gain"] for row in measured}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: (-gain.get(k, 0.0), k))]


def first_rejections(block: Block, rules: Sequence[Rule]) -> np.ndarray:
    """Position of the first rule that rejects each text, or -1; later rules see only what is left."""
    verdict = np.full(block.n_texts, -1)
    left = np.arange(block.n_texts)
    for number, rule in enumerate(rules):
        if not len(left):
            break
        rejected = rule.rejects(block)
        verdict[left[rejected]] = number
        block, left = block.take(~rejected), left[~rejected]
    return verdict


def apply_rules(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] | None = None) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    Rules run in the order of ``rule_order`` unless ``rules`` are given.  Null and empty
    texts have no words and are rejected by ``few_words``.  Equal rows get equal verdicts.
    """
    rules = rule_order(docs, text_col) if rules is None else rules
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(at)):
                part = batch.slice(block.first, block.n_texts)
                yield part.filter(pa.array(first_rejections(block, rules) < 0))

    return docs.mapInArrow(keep, docs.schema)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every document, rejected ones too.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` describe the text, null and empty texts with zeros.  ``base_failed``
    marks texts under 50 words or with over half of them in repeated 3-word windows; ``kept``
    is the verdict of the whole cascade, ``rejected_by`` the rule that ended it.
    """
    order = rule_order(docs, text_col)
    schema = (
        f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, rejected_by string"
    )
    names = np.array([rule.name for rule in order] + [None], object)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                n_words, n_repeat = word_counts(block), repeated_words(block)
                failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
                verdict = first_rejections(block, order)
                counts = [n_words, block.byte_sums(CHARACTERS), block.byte_sums(SYMBOLS), repeated_lines(block), n_repeat]
                columns = [
                    batch.column(0).slice(block.first, block.n_texts),
                    *(pa.array(x, pa.int64()) for x in counts),
                    pa.array(failed),
                    pa.array(~failed & (verdict < 0)),
                    pa.array(names[verdict], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(
                    columns,
                    [id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"],
                )

    return docs.select(id_col, text_col).mapInArrow(report, schema)
