"""Passages kept once, against a plain walk over all windows."""

from __future__ import annotations

import random
import re

from rentalytics.llm.passages import drop_repeated_windows

SCHEMA = "doc_id long, text string, n_words long"


def _walk(rows, window=20):
    """Doc id, kept text, words and removed words, found by remembering every window from the first document on."""
    seen, found = set(), []
    for doc, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            piece = tuple(words[k:k + window])
            if piece in seen:
                gone[k:k + window] = [True] * window
            seen.add(piece)
        found.append((doc, " ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone)))
    return found


def test_kept_words_equal_a_plain_walk(spark):
    # Made-up texts: few different words, so windows repeat, overlap and branch off each other everywhere.
    rng = random.Random(4)
    stock = [[rng.choice("abcdefgh") for _ in range(rng.randint(15, 60))] for _ in range(6)]
    texts = []
    for k in range(80):
        parts = [w for _ in range(rng.randint(0, 5)) for w in (rng.choice(stock)[rng.randint(0, 9):] + [f"u{k}"] * rng.randint(0, 2))]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(parts))
    texts += [None, "", "a " * 70, "b " + "a " * 30, "a b c " * 30, " ".join(["x y z"] * 20), "é é " * 25, "É é " * 25,
              " ".join(f"w{i * i % 997}" for i in range(30_000)), " ".join(f"w{i * i % 997}" for i in range(500, 2000))]
    rows = [(3 * k - 50, t, 0) for k, t in enumerate(texts)]
    got = drop_repeated_windows(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect())) == _walk(rows)


def test_ids_that_repeat_or_are_missing(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(7, text, 0), (7, text, 0), (8, text, 0), (None, text + " end", 0)]
    got = drop_repeated_windows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (7, 25), (7, 25), (8, 25)]
    got = drop_repeated_windows(spark.createDataFrame(rows[:3], SCHEMA)).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in got) == [(7, 0), (7, 0), (8, 25)]
    assert drop_repeated_windows(spark.createDataFrame([], SCHEMA)).count() == 0
