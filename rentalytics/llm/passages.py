"""Removing word sequences that an earlier document already holds, by compacting a De Bruijn graph.

Every window of so many words is an edge of the graph, between the windows one
word shorter that begin and end it. There are nearly as many edges as words, far
too many to shuffle, so they are compacted first. Each edge takes the least hash
of its word groups as its anchor, and neighbouring edges with one anchor form a
path. Equal edges have equal anchors, so two copies of a passage break into the
same paths, save at their ends. Spark then settles, over all documents:

1. which anchors occur in several documents, and whether they all have the same
   path there. If so, nothing branches off: the path stays in the first document
   and every other one loses it whole;
2. where paths branch, which document holds each single edge first.

Each result goes back to the coordinates it came from, where the words are cut out
of the text. Paths and edges count as equal by a digest of the words found at
those coordinates, not by the hashes that led there.

A passage that a third of all documents share has anchors with as many rows. Such
anchors are few, as each takes a share of all rows, so they go to every task;
only the others are joined by a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.llm.places import join_known
from rentalytics.llm.text import WordHashes, sliding
from rentalytics.operators.lineage import cut

GRAM = 8
NO_ID = -(1 << 63)


class Words(WordHashes):
    """A text's words, the windows among them and the paths that the windows form."""

    def __init__(self, text: str | None, window: int) -> None:
        super().__init__(text)
        self.window = window
        self.edges = max(0, self.count - window + 1)
        if self.edges:
            least = sliding(self.hashes(GRAM), window - GRAM + 1, np.minimum)
            self.first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
            self.end = np.append(self.first[1:], self.edges)
            self.anchor = least[self.first].view(np.int64)

    def digests(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Two numbers for each run of windows from ``first`` up to before ``end``: the digest of its words."""
        spans = zip(self.start[first].tolist(), self.stop[end + self.window - 2].tolist())
        return np.frombuffer(b"".join([xxhash.xxh3_128_digest(self.body[a:b]) for a, b in spans]), np.int64).reshape(-1, 2)

    def edges_of(self, anchors: list[int] | None) -> np.ndarray:
        """The windows on paths with one of these anchors."""
        return np.flatnonzero(np.repeat(np.isin(self.anchor, anchors or []), self.end - self.first))

    def repeated_here(self) -> np.ndarray:
        """Whether each window also starts earlier in this text."""
        repeated = np.ones(self.edges, bool)
        repeated[np.unique(self.hashes(self.window), return_index=True)[1]] = False
        return repeated

    def without(self, gone: np.ndarray) -> tuple[str, int]:
        """The text without the windows marked true, and how many words that takes away."""
        starts = np.cumsum(np.append(gone, np.zeros(self.window - 1, bool)))
        stay = starts == np.append(np.zeros(self.window, np.int64), starts)[:len(starts)]
        return b" ".join([w for w, s in zip(self.body.split(b" "), stay.tolist()) if s]).decode(), self.count - int(stay.sum())


def _batch(**columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({n: pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for n, c in columns.items()})


def _shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Per document, the anchors of paths to remove (``repeated``) and of paths to look at edge by edge (``branching``)."""
    def split(batches):
        for b in batches:
            doc, anchor, path = [], [], []
            for d, t in zip(*(c.to_pylist() for c in b.columns)):
                words = Words(t, window)
                if words.edges:
                    doc.append(np.full(len(words.first), d))
                    anchor.append(words.anchor)
                    path.append(words.digests(words.first, words.end)[:, 0])
            yield _batch(doc=doc, anchor=anchor, path=path)

    def visit(batches):
        for b in batches:
            found = [(d, np.unique(words.anchor)) for d, t in zip(*(c.to_pylist() for c in b.columns))
                     if (words := Words(t, window)).edges]
            yield _batch(doc=[np.full(len(a), d) for d, a in found], anchor=[a for _, a in found])

    paths = texts.mapInArrow(split, "doc long, anchor long, path long").groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("doc").alias("holder"), F.min("path").alias("a"), F.max("path").alias("b"))
    known = cut(paths.where("n > 1").select("anchor", "n", "holder", (F.col("a") != F.col("b")).alias("branches")))
    found = join_known(texts.mapInArrow(visit, "doc long, anchor long"), known, "anchor", ["doc", "anchor"])
    return cut(found.where("at.branches or at.holder < doc").groupBy("doc").agg(
        F.collect_list(F.when(~F.col("at.branches"), F.col("anchor"))).alias("repeated"),
        F.collect_list(F.when(F.col("at.branches"), F.col("anchor"))).alias("branching")))


def _first_edges(texts: DataFrame, shared: DataFrame, window: int) -> DataFrame:
    """Per document, which edges of its branching paths no earlier document has."""
    def single(batches):
        for b in batches:
            doc, high, low = [], [], []
            for d, t, branching in zip(*(c.to_pylist() for c in b.columns)):
                words = Words(t, window)
                at = words.edges_of(branching) if words.edges else np.zeros(0, np.int64)
                if len(at):
                    digests = words.digests(at, at + 1)
                    doc.append(np.full(len(at), d))
                    high.append(digests[:, 0])
                    low.append(digests[:, 1])
            yield _batch(doc=doc, high=high, low=low)

    edges = texts.join(shared.where(F.size("branching") > 0), "doc").select("doc", "text", "branching").mapInArrow(
        single, "doc long, high long, low long")
    return cut(edges.groupBy("high", "low").agg(F.min("doc").alias("doc")).groupBy("doc").agg(F.collect_list("low").alias("held")))


def drop_repeated_windows(docs: DataFrame, window: int = 20, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, text, n_words and n_removed.

    A word goes if it lies in ``window`` consecutive words that also start earlier:
    in a document with a smaller id, or further up in the same one. What counts is
    the input, not what is left of it. ``text`` holds the words that stay, joined by
    single spaces. Case matters, white space does not. Null, empty and short texts
    lose nothing. Of rows that share an id none is earlier than the others, and rows
    without an id come before all others. An empty table gives an empty result.
    """
    if window <= GRAM:
        raise ValueError(f"window must be over {GRAM} words")
    kind = docs.schema[doc_id].dataType.simpleString()
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc"),
                      F.col(text).alias("text"))

    def clean(batches):
        for b in batches:
            rows = []
            for t, repeated, branching, held in zip(*(c.to_pylist() for c in b.columns[1:])):
                words, left = Words(t, window), None
                if words.edges:
                    gone = words.repeated_here()
                    gone[words.edges_of(repeated)] = True
                    at, held = words.edges_of(branching), set(held or ())
                    gone[at] |= np.array([low not in held for low in words.digests(at, at + 1)[:, 1].tolist()], bool)
                    left = words.without(gone) if gone.any() else None
                rows.append((*(left or (words.body.decode(), 0)), words.count))
            texts, removed, sizes = zip(*rows) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    shared = _shared_anchors(own.select("doc", "text"), window)
    marks = shared.join(_first_edges(own.select("doc", "text"), shared, window), "doc", "left")
    return own.join(marks, "doc", "left").select("doc_id", "text", "repeated", "branching", "held").mapInArrow(
        clean, f"doc_id {kind}, text string, n_words long, n_removed long")
