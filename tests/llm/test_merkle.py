"""The Merkle manifest against trees built whole on one machine."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rentalytics.llm import merkle
from rentalytics.llm.text import lower_case

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][k:k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def _beside(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    found = []
    for level in levels[:-1]:
        run = at - at % 16
        found.append(("".join(level[run:at]), "".join(level[at + 1:run + 16])))
        at //= 16
    return found


def _plain(rows) -> dict[str, tuple]:
    """By leaf: what the manifest says of a row, with every tree built whole."""
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for own in sources.values():
        own.sort(key=lambda r: (r[0] is not None, r[0], _leaf(r)))
    trees = [_levels([_leaf(r) for r in sources[n]]) for n in names]
    top, found = _levels([t[-1][0] for t in trees]), {}
    for k, name in enumerate(names):
        for at, row in enumerate(sources[name]):
            beside = _beside(trees[k], at) + _beside(top, k)
            folded = _leaf([*row[:4], row[4] and row[4].lower()])
            for before, after in beside:
                folded = _hash(before, folded, after)
            found[_leaf(row)] = (row[0], trees[k][-1][0], top[-1][0], _hash(*(t for b in beside for t in b)), folded, folded == top[-1][0])
    return found


@pytest.mark.parametrize("big", [0, 1, 16, 17, 5000])
def test_manifest_equals_whole_trees(spark, big):
    # Made-up documents: sources of one, a few and many rows, nulls everywhere, a repeated id and an empty text.
    rows = [(k * 3, "big", "en", 9, f"Text {k}" if k % 2 else f"text {k}", "x") for k in range(big)]
    rows += [(1, None, None, None, None, None), (2, "", "de", 0, "", "x"), (5, "é", "de", 4, "éb C", "x"), (5, "é", "de", 4, "other", "x"),
             (None, "é", None, 1, "Q" * 100_000, "x")] + [(9, f"s{k}", "en", 1, "A", "x") for k in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = merkle.changed_versions(docs, F.lit(True), {"text": lower_case(F.col("text"))}).collect()
    assert len(got) == len(rows)
    assert {r["leaf"]: (r["doc_id"], *r[2:]) for r in got} == _plain(rows)


def test_untouched_documents_lead_to_the_root(spark):
    docs = spark.createDataFrame([(k, "a", "en", 1, "Text", "x") for k in range(40)], SCHEMA)
    got = merkle.changed_versions(docs, F.col("doc_id") == 3, {"text": F.lit("other")}).collect()
    assert [r["doc_id"] for r in got if not r["verified"]] == [3]
    assert merkle.changed_versions(docs.limit(0), F.lit(True), {}).count() == 0
