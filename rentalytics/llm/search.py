"""Ranked search turned round: the queries are indexed and the documents stream past.

Queries are few and documents many, so an inverted index over the terms of the
queries goes to every task. Each task runs its documents' term counts through it
and keeps the best documents of each query in a heap of fixed size. The heaps of
all tasks are merged in two steps, so that no step gathers more than a few
thousand rows of one query.

A score follows BM25 in whole numbers, so it depends neither on the order in
which terms are added nor on the machine. A term is a run of letters, digits and
characters beyond ASCII; A-Z count as lower case.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Each byte of a UTF-8 text as it counts in a term, with a space for those that separate terms.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
DOCS_AT_ONCE = 256
NO_ID = (1 << 63) - 1
SALTS = 1000


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class Index:
    """Inverted index of a block of queries: for each term, the queries that hold it and how often."""

    def __init__(self, texts: list[str | None]) -> None:
        self.queries = len(texts)
        self.number: dict[bytes, int] = {}
        places = np.array([(self.number.setdefault(t, len(self.number)), q) for q, text in enumerate(texts) for t in terms(text)],
                          np.int64).reshape(-1, 2)
        found, self.times = np.unique(places, axis=0, return_counts=True)
        self.query = found[:, 1]
        self.size = np.bincount(found[:, 0], minlength=len(self.number))
        self.start = np.cumsum(self.size) - self.size

    def scores(self, doc: np.ndarray, term: np.ndarray, part: np.ndarray, docs: int) -> np.ndarray:
        """Sum over each document and query of ``part``, what a term adds to a document's score."""
        each = self.size[term]
        row = np.repeat(np.arange(len(term)), each)
        posting = self.start[term][row] + np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
        total = np.zeros(docs * self.queries, np.int64)
        np.add.at(total, doc[row] * self.queries + self.query[posting], part[row] * self.times[posting])
        return total.reshape(docs, self.queries)


def _blocks(queries: DataFrame, block_chars: int) -> Iterator[tuple[list, list[str | None]]]:
    """Ids and texts of the queries, in blocks of about ``block_chars`` characters."""
    ids, texts, size = [], [], 0
    for q, text in queries.toLocalIterator():
        ids.append(q)
        texts.append(text)
        size += len(text or "") + 100
        if size >= block_chars:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _statistics(texts: DataFrame, shared) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all, and documents that hold each term of the index."""
    def count(batches):
        known = shared.value.number
        holding, docs, length = np.zeros(len(known), np.int64), 0, 0
        for b in batches:
            for text in b.column(0).to_pylist():
                words = terms(text)
                docs, length = docs + bool(words), length + len(words)
                holding[[known[t] for t in known.keys() & set(words)]] += 1
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *held.tolist()]), pa.array([docs, length, *holding[held].tolist()])],
                                         ["term", "n"])

    found = dict(texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(t, 0) for t in range(len(shared.value.number))])


def _best(rows: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, index: Index, k: int) -> DataFrame:
    """The ``k`` best documents of each query of an index: query, rank, doc_id and score."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    n_docs, length, holding = _statistics(docs.select("text"), shared)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)

    def stream(batches):
        index = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.queries)]
        least = np.ones(index.queries, np.int64)
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                ids, texts = (c.to_pylist() for c in batch.slice(at, DOCS_AT_ONCE).columns)
                words = [terms(t) for t in texts]
                n = np.array([len(w) for w in words], np.int64)
                m = 100 - 25 + 25 * n * n_docs // max(length, 1)
                held = np.array([d * len(weight) + t for d, own in enumerate(words) for t in map(index.number.get, own) if t is not None],
                                np.int64)
                held, tf = np.unique(held, return_counts=True)
                doc, term = np.divmod(held, max(len(weight), 1))
                part = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc]))
                scores = index.scores(doc, term, part, len(words))
                for d, q in zip(*(x.tolist() for x in np.nonzero(scores >= least))):
                    entry = int(scores[d, q]), -(NO_ID if ids[d] is None else ids[d])
                    if len(heaps[q]) < k:
                        heapq.heappush(heaps[q], entry)
                    else:
                        heapq.heappushpop(heaps[q], entry)
                    if len(heaps[q]) == k:
                        least[q] = heaps[q][0][0]
        rows = [(q, TaskContext.get().partitionId() % SALTS, s, None if d == -NO_ID else -d) for q, h in enumerate(heaps) for s, d in h]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4,
                                         ["query", "salt", "score", "doc_id"])

    heaps = docs.mapInArrow(stream, "query long, salt long, score long, doc_id long")
    return _best(_best(heaps, k, "query", "salt"), k, "query")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, text: str = "text", doc_id: str = "doc_id", query_id: str = "item_id",
           query_text: str = "text", block_chars: int = 8_000_000) -> DataFrame:
    """The ``k`` best documents of every query: the query's id, rank, doc_id and score.

    Only documents that share a term with the query are listed, equal scores by
    ascending doc_id. A null text has no terms, and a missing doc_id comes last.
    Repeated rows each have a place of their own, among the documents as among the
    queries. Without documents or queries the result is empty. Queries are indexed
    in blocks of ``block_chars`` characters, each of which reads the documents twice.
    """
    kind = queries.schema[query_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = docs.sparkSession.createDataFrame([], f"`{query_id}` {kind}, rank int, doc_id long, score long")
    for ids, texts in _blocks(queries.select(query_id, query_text), block_chars):
        names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"query long, `{query_id}` {kind}")
        best = _search_block(rows, Index(texts), k)
        found = found.union(best.join(F.broadcast(names), "query").select(query_id, "rank", "doc_id", "score"))
    return found
