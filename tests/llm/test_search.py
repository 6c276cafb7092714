"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from rentalytics.llm.search import search

DOCS, QUERIES = "doc_id long, text string, rank string", "item_id string, text string, score long"


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in
            re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _ranked(docs, queries, k):
    counted = [(d, Counter(_terms(t))) for d, t, _ in docs]
    n_docs, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df, found = Counter(t for _, c in counted for t in c), []
    for q, text, _ in queries:
        scored = []
        for d, c in counted:
            m = 75 + 25 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in _terms(text) if c[t])
            if score > 0:
                scored.append((-score, d is None, d or 0, d))
        found += [(q, r + 1, d, -s) for r, (s, _, _, d) in enumerate(sorted(scored)[:k])]
    return found


@pytest.mark.parametrize("block_chars", [8_000_000, 150])
def test_ranks_equal_scoring_everything(spark, block_chars):
    # Made-up texts from few words, so that scores tie often; copies, nulls, a missing id, punctuation and a very long text.
    rng = random.Random(2)
    words = ["Ab", "ab", "c_d", "é", "É", "x9", "9", "z z", "q", "r", "s"]
    docs = [(k, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(0, 12))), "x") for k in range(400)]
    docs += [(900, None, "x"), (901, "", "x"), (902, "--", "x"), (None, "Ab q", "x"), (903, "ab q r " * 20_000, "x"), (5, docs[5][1], "x")]
    queries = [("a", "ab AB é", 0), ("b", "q, r! nothing", 0), ("c", None, 0), ("d", "unknown words", 0), (None, "x9 9 c", 0), ("e", "É s " * 50, 0)]
    got = search(spark.createDataFrame(docs, DOCS).repartition(6), spark.createDataFrame(queries, QUERIES), k=7, block_chars=block_chars)
    assert Counter(map(tuple, got.collect())) == Counter(_ranked(docs, queries, 7))


def test_nothing_to_search(spark):
    docs, queries = spark.createDataFrame([(1, "a", "x")], DOCS), spark.createDataFrame([("q", "a", 0)], QUERIES)
    assert search(docs.limit(0), queries).count() == search(docs, queries.limit(0)).count() == 0
