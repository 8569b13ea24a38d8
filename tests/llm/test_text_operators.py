"""The training-text operators against direct computations on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallystream.llm import packing
from tallystream.llm.exact_dedup import exact_duplicates
from tallystream.llm.labelled import fold
from tallystream.llm.mixing import mix_sources, source_targets
from tallystream.llm.near_dedup import near_duplicates, without_near_duplicates
from tallystream.llm.quality_knn import quality_scores
from tallystream.llm.quality_rules import apply_rules, quality_report
from tallystream.llm.toxicity import ExampleIndex, toxicity_scores
from tallystream.llm.warc_revisits import resolve_revisits
from tallystream.llm.words import blocks

SCHEMA = "doc_id long, text string, source string, digest string, id string, key int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def table(spark, texts, sources=None):
    """Documents with extra columns named like those the operators use inside."""
    rows = [(k, t, sources[k] if sources else "s", "x", None, 7) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    long = prose(1, 30_000)
    near = prose(2, 200).split(" ")
    edited = [" ".join(near[:k] + ["changed"] + near[k + 1 :]) for k in (20, 90, 150)]
    return [None, "", " \n\t", "one", "One", "ÀB c", "Àb C", "àb c", long, long.upper(), " ".join(near), *edited, prose(3, 60), "a b c d", "a\x0bb\xa0c d"]


def test_words_are_split_at_ascii_space_only(odd_texts):
    found = [n for block in blocks(pa.array(odd_texts)) for n in np.diff(block.bounds)]
    assert found == [len((t or "").encode().split()) for t in odd_texts]


def test_exact_duplicates(spark, odd_texts):
    groups = defaultdict(list)
    for k, text in enumerate(odd_texts):
        groups[(text or "").encode().lower()].append(k)
    expected = {(k, max(g), len(g), k == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for k in g}
    assert {tuple(row) for row in exact_duplicates(table(spark, odd_texts)).collect()} == expected


def test_near_duplicates_equal_all_pairs(spark, odd_texts):
    base = prose(9, 120).split(" ")
    rng = random.Random(4)
    copies = [" ".join("new" if rng.random() < 0.02 else w for w in base) for _ in range(25)]
    texts = odd_texts + copies + copies[:3]
    words = [(t or "").encode().lower().split() for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    docs = table(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {k: (len(s), group[k], group[k] == k) for k, s in enumerate(sets)}
    rest = without_near_duplicates(docs)
    assert rest.columns == docs.columns and rest.count() == len(set(group))


def test_documents_without_an_id_are_compared(spark):
    rows = [(1, prose(1, 50)), (None, prose(1, 50)), (None, prose(2, 50)), (None, prose(2, 50)), (None, prose(3, 50)), (None, None)]
    rest = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, rest)) == sorted(str(r) for r in spark.createDataFrame([rows[k] for k in (0, 2, 4, 5)], "doc_id long, text string").collect())


def test_quality_rules(spark, odd_texts):
    shouted, listed = prose(7, 80).upper(), prose(8, 80).replace(" ", " | ")
    docs = table(spark, [*odd_texts, shouted, listed, "again and again " * 40])
    report = {r.doc_id: r for r in quality_report(docs).collect()}
    assert len(report) == docs.count()
    for k, text in enumerate(odd_texts):
        words = (text or "").encode().split()
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        row = report[k]
        assert (row.n_words, row.n_repeat_words, row.word_chars) == (len(words), len(inside), sum(len(w.decode()) for w in words))
    kept = {r.doc_id for r in apply_rules(docs).collect()}
    assert kept == {k for k, r in report.items() if r.kept}
    assert {8, 10, 14} <= kept and not {0, 1, 3, 17, 18, 19} & kept


def test_targets_are_filled_by_weight(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 100), (None, 1000), ("z", 0)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    # Of 3300 words, a, c and z stop at twice their size; b and null, of weights 1 and 1, share the rest.
    assert targets == pytest.approx({"a": 200, "b": 1450, "c": 200, "z": 0, None: 1450})


def test_mix_comes_near_its_targets(spark):
    sources = [("a", "b", None)[k % 3] for k in range(3000)]
    mix = mix_sources(table(spark, [prose(k % 50, 20) for k in range(3000)], sources))
    totals = mix.groupBy("doc.source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("target").alias("t"), F.max("copies").alias("m"))
    for row in totals.collect():
        assert row.n == pytest.approx(row.t, rel=0.002) and row.m <= 2
    small = mix_sources(table(spark, [prose(k, 5 + k % 90) for k in range(600)], [str(k % 12) for k in range(600)]))
    totals = small.groupBy("doc.source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("target").alias("t"))
    assert all(row.n == pytest.approx(row.t, rel=0.05) for row in totals.collect())
    assert mix_sources(table(spark, [])).count() == 0


def test_packing_keeps_every_piece_and_beats_no_bound():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 2048, 300)
    packed = packing.evolve(lengths, [], 3)
    fill = np.bincount(packed, lengths)
    assert fill.max() <= packing.CAPACITY and fill.min() > 0 and fill.sum() == lengths.sum()
    plain = packing.best_fit(np.full(300, -1), lengths)
    assert packing.fitness(packed, lengths) >= packing.fitness(plain, lengths)
    child = packing.crossover(packed, plain, lengths, rng)
    assert np.bincount(child, lengths).max() <= packing.CAPACITY


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_words_coded_in_parts_equal_whole_texts(odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, by_word = Tokenizer.from_file(path), packing.WordIds(path)
    marks = "don't, I'LL! x'. ,x' 's, a\u2260 \u00bb,\u00ab 3.14%), U.S.A. ... \u00c9COLE, H\u0331, h\u0331! \x01, a\x01. _a_"
    special = "<|endoftext|>, <|ENDOFTEXT|> A<|startoftext|>"
    for text in [*odd_texts, marks, special, marks]:
        expected = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(by_word((text or "").encode()), "<u4").tolist() == expected


def test_example_search_is_exact():
    rng = np.random.default_rng(2)
    space = (rng.random((500, 30)) * (rng.random((500, 30)) < np.linspace(0.005, 0.2, 30))).astype(np.float32)
    index = ExampleIndex(*np.nonzero(space), space[space > 0], *space.shape)
    assert 0 < len(index.matrix) < 30
    texts = np.repeat(np.arange(100), 4)
    terms = np.concatenate([np.sort(rng.choice(30, 4, replace=False)) for _ in range(100)])
    weights = rng.random(400).astype(np.float32)
    found = list(index.nearest(texts, terms, weights, 100, 10))
    assert len(found) == 100
    for k, (ids, scores) in enumerate(found):
        every = space[:, terms[texts == k]] @ weights[texts == k]
        best = np.sort(every)[::-1][:10]
        assert scores == pytest.approx(best[best > 0], abs=1e-5) and scores == pytest.approx(every[ids], abs=1e-5)


def test_rare_toxic_words_count(spark):
    # Made-up insults, each in two texts only: one to learn from and one to judge.
    texts = [f"{k // 2}x{k // 2} {prose(k, 5)}" if k < 40 else prose(k, 30) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k < 40)) for k in range(400)], "doc_id long, toxic int")
    rows = toxicity_scores(table(spark, texts), labels, (F.col("doc_id") >= 40) | (F.col("doc_id") % 2 == 0)).collect()
    nearest = {r.doc_id: r.evidence[0].label for r in rows if r.doc_id < 40 and r.doc_id % 2}
    assert len(nearest) == 20 and all(nearest.values())


def test_classifiers_tell_held_out_documents(spark):
    good = [prose(k, 60) for k in range(120)]
    bad = [prose(k, 60).upper() + " nasty" for k in range(200, 260)]
    docs = table(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(k, int(k < 120), int(k >= 120)) for k in range(180)], "doc_id long, quality int, toxic int")
    for score, column in ((quality_scores, "quality"), (toxicity_scores, "toxic")):
        found = score(docs, labels, fold("doc_id", 4) != 2).join(labels.where(fold("doc_id", 4) == 2), "doc_id")
        rows = found.select("score", column).collect()
        assert np.mean([(s > 0.5) == bool(y) for s, y in rows]) > 0.95
        assert score(docs, labels.limit(0), F.lit(True)).where("score BETWEEN 0 AND 1").count() == 182


def test_revisits_take_the_latest_earlier_response(spark):
    def record(k, url, hour, revisit, **headers):
        return k, url, hour * 3600, revisit, {n.replace("_", "-"): v for n, v in headers.items()}

    rows = [
        record(1, "http://a.org/x", 1, False, ETag="1", Content_Type="text/html"),
        record(2, "https://A.org:443/x#f", 5, False, ETag="2", Content_Type="text/html"),
        record(3, "http://a.org/x", 5, True, ETag="1"),
        record(4, "http://a.org/x", 9, True, etag='2', Date="d", content_type="none"),
        record(5, "http://a.org/x", 9, True, etag="3"),
        record(6, "http://b.org/", 9, True, etag="3"),
        record(7, None, 9, True),
        record(8, "http://a.org/x", 9, True),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, s long, revisit boolean, headers map<string,string>")
    found = {r.record_id: r for r in resolve_revisits(records.withColumn("captured", F.timestamp_seconds("s"))).collect()}
    assert {k: (r.payload_id, r.outcome) for k, r in found.items()} == {
        3: (1, "resolved"), 4: (2, "resolved"), 5: (None, "changed"), 6: (None, "missing"), 7: (None, "missing"), 8: (2, "unverified"),
    }
    assert found[4].headers == {"etag": "2", "content-type": "text/html", "date": "d"}
