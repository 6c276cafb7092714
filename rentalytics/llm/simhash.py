"""SimHash near-duplicate detection by anchor-point covering.

A document's fingerprint has 64 bits; a bit is set if more than half of the
XXH64 values (seed 42) of its word shingles set it. Words are taken after
lower-casing A-Z, repeated shingles count each time, a text shorter than a
shingle is one shingle, and a text without words has fingerprint zero.

Close fingerprints are found without comparing all pairs. The anchors are the
pairs of codewords of the perfect binary Golay code of length 23, laid over the
first 46 bits. Every fingerprint has one home anchor within the code's covering
radius (3 in each half) and is also sent to every anchor within that radius plus
the distance threshold. If two fingerprints differ in no more bits than the
threshold, one of them visits the other's home, where they are compared in full.
Equal fingerprints are merged first, so copies make no pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.llm.text import folded, unused
from rentalytics.operators.components import connected_components
from rentalytics.operators.lineage import cut

GOLAY_BITS, RADIUS = 23, 3
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, divides x^23 + 1
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text already in lower case, as an unsigned number."""
    words = text.split()  # for bytes, white space is ASCII only
    if not words:
        return 0
    pieces = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, 42) for p in pieces), np.uint64)
    ones = sum(np.unpackbits(hashes[k:k + SHINGLES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
               .sum(axis=0, dtype=np.int64) for k in range(0, len(hashes), SHINGLES_AT_ONCE))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def _fingerprints(docs: DataFrame, shingle: int, text: str, doc_id: str) -> DataFrame:
    """``(doc_id, fp)`` with the fingerprint's bits as a signed long."""
    def run(batches):
        for b in batches:
            found = np.array([fingerprint(t.as_buffer().to_pybytes(), shingle) for t in folded(b.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, fp long")


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit numbers, read as polynomials, by the Golay code's generator."""
    rest = words.astype(np.int64)
    for bit in range(GOLAY_BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


class _Patterns:
    """All 23-bit patterns of one excess over the radius, sorted by syndrome."""

    def __init__(self, excess: int) -> None:
        weights = range(RADIUS + 1) if excess == 0 else [RADIUS + excess]
        flips = np.array([sum(1 << i for i in c) for w in weights for c in combinations(range(GOLAY_BITS), w)])
        of = syndromes(flips)
        self.flips = flips[np.argsort(of, kind="stable")]
        self.count = np.bincount(of, minlength=1 << 11)
        self.start = np.cumsum(self.count) - self.count


def anchors(fps: np.ndarray, patterns: list[_Patterns]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each split of the threshold between the halves: row numbers and the anchors to visit.

    The first entry holds the home anchors, one for each fingerprint in order.
    """
    halves = [fps & (1 << GOLAY_BITS) - 1, fps >> GOLAY_BITS & (1 << GOLAY_BITS) - 1]
    low, high = (syndromes(h) for h in halves)
    found = []
    for i, p in enumerate(patterns):
        for q in patterns[: len(patterns) - i]:
            each = p.count[low] * q.count[high]
            row = np.repeat(np.arange(len(fps)), each)
            k = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
            width = q.count[high][row]
            a = halves[0][row] ^ p.flips[p.start[low][row] + k // width]
            b = halves[1][row] ^ q.flips[q.start[high][row] + k % width]
            found.append((row, a | b << GOLAY_BITS))
    return found


def close_pairs(fps: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of the distinct longs ``fp`` that differ in at most ``max_distance`` bits."""
    def visits(home: bool):
        def run(batches):
            patterns = [_Patterns(e) for e in range(1 if home else max_distance + 1)]
            for batch in batches:
                fp = batch.column(0).to_numpy()
                for at in range(0, len(fp), 2000):
                    for row, anchor in anchors(fp[at:at + 2000], patterns):
                        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(fp[at:at + 2000][row])], ["anchor", "fp"])
        return run

    homes = fps.mapInArrow(visits(True), "anchor long, fp long").withColumnRenamed("fp", "a")
    guests = fps.mapInArrow(visits(False), "anchor long, fp long").withColumnRenamed("fp", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return homes.join(guests, (homes.anchor == guests.anchor) & near).select("a", "b")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked if their fingerprints differ in at most ``max_distance``
    bits; the component id is the least document id that can be reached over
    links. A null text counts as empty, repeated rows each get a row, and an
    empty table gives an empty result.
    """
    prints = cut(_fingerprints(docs, shingle, text, doc_id))
    distinct = cut(prints.groupBy("fp").agg(F.min("doc_id").alias("least")))
    roots = connected_components(close_pairs(distinct.select("fp"), max_distance))
    placed = distinct.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))
    component = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = placed.select("fp", "root").join(component, "root").drop("root")
    return prints.join(of_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_distance: int = 2, text: str = "text",
                     doc_id: str = "doc_id") -> DataFrame:
    """One row of ``docs`` of each group of near copies: the one with the least id.

    Rows are told apart by id and text, so unlike texts that share an id, or have
    none, are documents of their own. Rows equal in both are one document. A row
    without an id stays only if no row of its group has one.
    """
    key, body = unused(docs, "document"), F.coalesce(F.col(text), F.lit(""))
    ids = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.xxhash64(body).alias("high"),
                   F.xxhash64(F.lit(shingle), body).alias("low"))
    keyed = docs.withColumn(key, ids)
    leaders = simhash_groups(keyed, shingle, max_distance, text, key).select(F.col("component_id").alias(key)).distinct()
    return keyed.join(leaders, key, "left_semi").dropDuplicates([key]).drop(key)
