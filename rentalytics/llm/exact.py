"""Exact deduplication that keeps its balance when one text fills a third of the corpus.

Copies combine in three steps: within each input partition, then per digest and
salt, then across the salts of a digest. Every step groups by the whole text
beside its SHA-256, so texts count as equal only if they are identical after
lower-casing A-Z. Texts travel compressed; compression is lossless and
deterministic, so comparing compressed texts compares the texts.

A null text counts as empty. Of equal texts the row with the largest id stays,
a null id being smaller than any other. Rows that repeat both id and text are
one document.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rentalytics.llm.text import extended, folded, unused


def _digests(batches, text: int, body: bool, salts: int = 1):
    """Append SHA-256, a second check value and, if ``body``, salt and compressed text to each batch."""
    codec = pa.Codec("zstd", 1)
    salt = TaskContext.get().partitionId() % salts
    for batch in batches:
        texts = [t.as_buffer() for t in folded(batch.column(text))]
        extra = [pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                 pa.array([xxhash.xxh64_intdigest(t) >> 1 for t in texts], pa.int64())]
        names = ["sha", "check"]
        if body:
            extra += [pa.array([salt] * len(texts), pa.int32()),
                      pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())]
            names += ["salt", "body"]
        yield pa.RecordBatch.from_arrays(batch.columns + extra, batch.schema.names + names)


def _groups(docs: DataFrame, text: str, doc_id: str, salts: int) -> DataFrame:
    """One row per distinct text: sha, check, keep_id and group_size."""
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        lambda batches: (b.drop_columns("text") for b in _digests(batches, 1, True, salts)),
        f"id {kind}, sha string, check long, salt int, body binary")
    salted = rows.groupBy("sha", "check", "salt", "body").agg(F.max("id").alias("id"), F.count("*").alias("n"))
    return (salted.groupBy("sha", "check", "body")
            .agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size")).drop("body"))


def exact_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", salts: int = 16) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    ``keep_id`` is the id that stays for the document's text and ``text_sha256``
    the lower-case hex digest of the normalised text. An empty table gives an
    empty result.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        lambda batches: (b.drop_columns("text") for b in _digests(batches, 1, False)),
        f"id {kind}, sha string, check long")
    return rows.join(_groups(docs, text, doc_id, salts), ["sha", "check"]).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", salts: int = 16) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns."""
    key = unused(docs, "text_key")

    def name(i, sha):
        return F.concat_ws(":", F.coalesce(i.cast("string"), F.lit("")), sha)

    keep = _groups(docs, text, doc_id, salts).select(name(F.col("keep_id"), F.col("sha")).alias(key))
    at = docs.columns.index(text)
    sha = unused(docs, "text_sha")

    def with_sha(batches):
        for b in _digests(batches, at, False):
            yield pa.RecordBatch.from_arrays(b.columns[:-1], b.schema.names[:-2] + [sha])

    return (docs.mapInArrow(with_sha, extended(docs, sha, StringType())).withColumn(key, name(F.col(doc_id), F.col(sha)))
            .join(keep, key, "left_semi").dropDuplicates([key]).select(*docs.columns))
