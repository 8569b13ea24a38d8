"""Importance draws, ranked search and licence notices against direct computations on made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallystream.llm import license_rules
from tallystream.llm.importance import importance_draw, resampled_documents, score_at_rank
from tallystream.llm.lexical_search import ranked_documents
from tallystream.llm.license_scan import license_notices
from tests.llm.test_text_operators import prose

SCHEMA = "doc_id long, text string, id string, score int, item int, row string, words string, n int, level string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def documents(spark, texts):
    """Documents with extra columns named like those the operators use inside."""
    return spark.createDataFrame([(k, t, "x", 1, 2, "y", "z", 3, "l") for k, t in enumerate(texts)], SCHEMA)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def odd_texts():
    texts = [prose(k, 5 + 3 * k) for k in range(40)]
    return [None, "", " \n\t-", "One", "x" * 50_000, "ÀB İ c\u2028d K", prose(1, 40_000).upper(), *texts, *texts[20:25], "a-b_c~a a" * 20]


@pytest.mark.parametrize("longest_run", [1, 2])
def test_importance_draw(spark, odd_texts, longest_run):
    runs = lambda t: [" ".join(w[k : k + n]) for w in [words(t)] for n in range(1, longest_run + 1) for k in range(len(w) - n + 1)]
    buckets, wanted = 500, [prose(3, 30), None, "À c"]
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    own, target = (Counter(bucket(r) for t in table for r in runs(t)) for table in (odd_texts, wanted))
    gain = [
        math.floor(1000 * math.log((target[b] + 1) * (own.total() + buckets) / ((own[b] + 1) * (target.total() + buckets))))
        for b in range(buckets)
    ]
    expected = {}
    for k, text in enumerate(odd_texts):
        gains = [gain[bucket(r)] for r in runs(text)]
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        expected[k] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    eligible = sorted((k for k, t in enumerate(odd_texts) if len(words(t)) >= 20), key=lambda k: (-expected[k][2], k))
    for rank, k in enumerate(eligible[: len(eligible) * 30 // 100], 1):
        expected[k][3] = rank
    settings = dict(share=30, buckets=buckets, most_words=longest_run, seed=7)
    docs, items = documents(spark, odd_texts), spark.createDataFrame([(t,) for t in wanted], "text string")
    assert {r[0]: list(r)[1:] for r in importance_draw(docs, items, **settings).collect()} == expected
    drawn = resampled_documents(docs, items, **settings)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == set(eligible[: len(eligible) * 30 // 100])


def test_importance_draw_counts_repeated_rows_and_takes_empty_tables(spark):
    same = spark.createDataFrame([(1, prose(1, 30))] * 10 + [(None, prose(1, 30))] * 10, "doc_id long, text string")
    ranks = [r["rank"] for r in importance_draw(same, same, share=75).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 16)) and ranks.count(None) == 5
    assert importance_draw(same.limit(0), same).count() == 0
    assert importance_draw(same, same.limit(0)).where("rank IS NOT NULL").count() == 2


def test_score_at_rank_widens_its_bracket(spark):
    scores = [k * k % 997 - 300 for k in range(3000)] + [5] * 2000
    table = spark.createDataFrame([(s,) for s in scores], "s long")
    for rank in (1, 2, 499, 2500, 4999, 5000):
        assert score_at_rank(table, rank, len(scores)) == sorted(scores, reverse=True)[rank - 1]


def test_ranked_documents(spark, odd_texts, monkeypatch):
    items = [(1, odd_texts[12]), (2, "one À K"), (2, prose(30, 9)), (3, None), (4, "nowhere"), (None, "c a"), (5, odd_texts[27])]
    counts = [(k, Counter(words(t)), len(words(t))) for k, t in enumerate(odd_texts) if words(t)]
    total, holding = sum(n for *_, n in counts), Counter(w for _, c, _ in counts for w in c)
    expected = set()
    for item in {i for i, _ in items}:
        terms, scores = {w for i, t in items if i == item for w in words(t)}, []
        for k, count, n in counts:
            length = 10 + 90 * n * len(counts) // total
            rarity = lambda w: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[w] + 1)))
            score = sum(rarity(w) * (10**9 * count[w] // (1000 * count[w] + 8 * length)) for w in terms if w in count)
            scores += [(-score, k)] * (score > 0)
        expected |= {(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:4], 1)}
    docs, queries = documents(spark, odd_texts), spark.createDataFrame(items, "item_id int, text string")
    assert {tuple(r) for r in ranked_documents(docs, queries, 4).collect()} == expected
    monkeypatch.setattr("tallystream.llm.lexical_search.TERMS_PER_SCAN", 5)  # several scans
    monkeypatch.setattr("tallystream.llm.lexical_search.MOST_WAITING", 3)
    assert {tuple(r) for r in ranked_documents(docs, queries, 4).collect()} == expected
    assert ranked_documents(docs.limit(0), queries).count() == ranked_documents(docs, queries.limit(0)).count() == 0


def test_license_notices(spark, odd_texts):
    texts = [
        *odd_texts,
        "Licensed under the\nApache License, Version 2.0. MIT license; Mit-License and mit licenses",
        "This is free software: GNU Lesser General Public License v2.1 or the MIT License",
        "SPDX-License-Identifier: GPL-2.0-only",
        "mit license " * 3000,
        "the general public likes a license",
    ]
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    found = {r.doc_id: r for r in license_notices(documents(spark, texts)).collect()}
    assert sorted(found) == list(range(len(texts)))
    for k, text in enumerate(texts):
        own = words(text)
        places = sorted((n, label) for p, label in phrases.items() for n in range(len(own)) if own[n : n + len(p.split())] == p.split())
        assert found[k].n_words == len(own)
        assert [(n.start, n.label) for n in found[k].notices if n.phrase] == places
        assert all(own[n.start : n.start + len(n.words.split())] == n.words.split() for n in found[k].notices)
    labels = [[n.label for n in found[k].notices if not n.phrase] for k in range(len(odd_texts), len(texts))]
    assert labels == [["apache", "apache-2.0"], ["lgpl-2.1"], ["gpl-2.0-only"], [], []]


def test_repeated_and_nameless_documents_keep_their_notices(spark):
    docs = spark.createDataFrame([(1, "mit license"), (1, "mit license"), (1, "apache license 2"), (None, "isc license"), (None, None)], "doc_id long, text string")
    rows = license_notices(docs).select("doc_id", F.transform("notices", lambda n: n["label"])).collect()
    expected = [(1, ["apache", "apache-2.0"]), (1, ["mit"]), (1, ["mit"]), (None, ["isc"]), (None, [])]
    assert sorted(map(tuple, rows), key=repr) == expected
    assert license_notices(docs.limit(0)).count() == 0


def test_every_license_rule_can_be_reached():
    for rule in license_rules.RULES:
        signature = rule.signature.replace("licen[cs]e", "license")
        assert rule.keyword in signature and any(gate in signature for gate in license_rules.GATES), rule
    assert len(license_rules.RULES) > 200
