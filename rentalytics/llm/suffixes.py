"""Passages that repeat across documents, found with a sparse suffix array.

Of all suffixes of all texts, only those stay that start at a minimiser: the
least hash of 24 words among 27 neighbours. Content alone selects them, and any
50 words hold one, so a passage of that length has the same suffix kept wherever
it stands. Suffixes whose first 24 words occur in one document only are dropped.
The rest are sorted across the cluster and compared with their neighbours from
other documents, to the right and then to the left of where they start.

Neighbours settle word groups that occur twice. Where a group occurs more often,
the suffix that shares most words to the left may sort far away, so all windows
of a passage's length around it are also grouped by a 128-bit digest of their words.

The sort splits a passage that fills a third of the corpus over many tasks, as
the document breaks ties. The two suffixes on either side of a split are compared
on the driver, one pair for each task.
"""

from __future__ import annotations

from itertools import takewhile

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.llm.text import WordHashes, sliding
from rentalytics.operators.lineage import cut

GRAM = 24
NONE = np.zeros(0, np.int64)
ROW = "right string, left string, doc long, pos int"


def minimisers(text: str | None, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the kept word groups; any ``passage`` words hold one."""
    width = passage - GRAM + 1
    words = WordHashes(text)
    if words.count < passage:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gram = words.hashes(GRAM)
    least = sliding(gram, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    kept = gram == sliding(np.concatenate([edge, least, edge]), width, np.maximum)
    # One word over and over: both ends and now and then between is enough.
    kept[1:] &= (gram[1:] != gram[:-1]) | (np.append(gram[2:], ~gram[-1]) != gram[1:]) | (np.arange(1, len(gram)) % width == 0)
    at = np.flatnonzero(kept)
    return at, gram[at].view(np.int64)


def _same(a: list[str], b: list[str]) -> int:
    return sum(1 for _ in takewhile(lambda p: p[0] == p[1], zip(a, b)))


def match(a: tuple, b: tuple, passage: int) -> list[tuple[int, int, int]]:
    """``(doc, start, end)`` in both documents of what two suffixes share around their starts, if long enough."""
    right = _same(a[0].split(" "), b[0].split(" "))
    left = _same(a[1].split(" "), b[1].split(" ")) if a[1] and b[1] else 0
    return [(r[2], r[3] - left, r[3] + right) for r in (a, b)] if left + right >= passage else []


def _neighbours(rows: list[tuple], passage: int):
    """Matches of each sorted suffix with the nearest one before it, and after it, from another document."""
    for order in (rows, rows[::-1]):
        last = other = None
        for row in order:
            if last and last[2] != row[2]:
                other = last
            if other:
                yield from match(other, row, passage)
            last = row


def repeated_passages(docs: DataFrame, passage: int = 50, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per repeated passage of a document: doc_id, start, end and n_words.

    A passage has at least ``passage`` words that also stand, in the same order,
    in another document; ``start`` and ``end`` (exclusive) count words. White
    space does not matter, case does. Overlapping passages are reported as one.
    Null and short texts have none, and rows that repeat both id and text are one
    document. An empty table gives an empty result.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def key_of(doc, body: bytes) -> int:
        return xxhash.xxh64_intdigest(body, xxhash.xxh32_intdigest(str(doc))) >> 1

    def select(batches):
        for b in batches:
            doc, gram, pos = [NONE], [NONE], [NONE]
            for d, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                at, hashes = minimisers(t, passage)
                if len(at):
                    doc.append(np.full(len(at), key_of(d, t.encode())))
                    gram.append(hashes)
                    pos.append(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(doc)), pa.array(np.concatenate(gram)), pa.array(np.concatenate(pos).astype(np.int32))],
                ["doc", "gram", "pos"])

    def keyed(batches):
        for b in batches:
            keys = [key_of(d, (t or "").encode()) for d, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(keys, pa.int64())], ["doc_id", "text", "doc"])

    def cut_out(batches):
        before = passage - GRAM
        for b in batches:
            rows = []
            for doc, t, places, _ in zip(*(c.to_pylist() for c in b.columns)):
                words = [w.decode() for w in t.encode().split()]
                rows += [(" ".join(words[p:p + passage]), " ".join(words[max(0, p - before):p][::-1]), doc, p) for p in places]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 4, (pa.string(), pa.string(), pa.int64(), pa.int32()))],
                ["right", "left", "doc", "pos"])

    def digests(batches):
        for b in batches:
            doc, start, found = [NONE], [NONE], []
            for d, t, _, places in zip(*(c.to_pylist() for c in b.columns)):
                if places:
                    words = WordHashes(t)
                    at = np.unique(np.add.outer(places, np.arange(GRAM - passage, 1)))
                    at = at[(at >= 0) & (at <= words.count - passage)]
                    bounds = zip(words.start[at].tolist(), words.stop[at + passage - 1].tolist())
                    found += [xxhash.xxh3_128_digest(words.body[x:y]) for x, y in bounds]
                    doc.append(np.full(len(at), d))
                    start.append(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), pa.array(np.concatenate(doc)), pa.array(np.concatenate(start).astype(np.int32))],
                ["digest", "doc", "start"])

    def compare(batches):
        part = TaskContext.get().partitionId()
        rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))]
        if not rows:
            return
        spans = set(_neighbours(rows, passage))
        out = [(d, s, e, None, None, None) for d, s, e in spans]
        out += [(r[2], r[3], 0, part * 2 + k, r[0], r[1]) for k, r in enumerate((rows[0], rows[-1]))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.string()))],
            ["doc", "start", "end", "edge", "right", "left"])

    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kept = own.mapInArrow(select, "doc long, gram long, pos int")
    shared = (kept.groupBy("gram").agg(F.min("doc").alias("a"), F.max("doc").alias("b"), F.count("*").alias("n"))
              .where("a <> b").select("gram", (F.col("n") > 2).alias("often")))
    places = kept.join(shared, "gram").groupBy("doc").agg(
        F.collect_set("pos").alias("places"), F.collect_set(F.when(F.col("often"), F.col("pos"))).alias("crowded"))
    texts = (own.mapInArrow(keyed, f"doc_id {kind}, text string, doc long").drop("doc_id").join(places, "doc")
             .dropDuplicates(["doc"]).select("doc", "text", "places", "crowded"))
    suffixes = texts.mapInArrow(cut_out, ROW)
    windows = texts.mapInArrow(digests, "digest binary, doc long, start int")
    repeated = windows.groupBy("digest").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a <> b").select("digest")
    alike = windows.join(repeated, "digest").select("doc", "start", (F.col("start") + passage).alias("end"))
    found = cut(suffixes.repartitionByRange("right", "left", "doc", "pos").sortWithinPartitions("right", "left", "doc", "pos")
                .mapInArrow(compare, "doc long, start int, end int, edge int, right string, left string"))
    edges = [(r["right"], r["left"], r["doc"], r["start"]) for r in found.where("edge is not null").orderBy("edge").collect()]
    across = [s for a, b in zip(edges[1::2], edges[2::2]) if a[2] != b[2] for s in match(a, b, passage)]
    spans = found.where("edge is null").select("doc", "start", "end").union(
        docs.sparkSession.createDataFrame(across, "doc long, start int, end int")).union(alike)
    order = Window.partitionBy("doc").orderBy("start", "end")
    joined = (spans.withColumn("reach", F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("run", F.sum((F.col("start") > F.coalesce("reach", F.lit(-1))).cast("int")).over(order))
              .groupBy("doc", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    names = own.mapInArrow(keyed, f"doc_id {kind}, text string, doc long").select("doc_id", "doc").distinct()
    return joined.join(names, "doc").select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"))
