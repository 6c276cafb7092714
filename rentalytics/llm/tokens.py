"""Token ids in Parquet, laid out for selective reads.

Each document is a row with its ids as a list column. Rows are sorted by document
id, so row-group statistics and page indexes lead a filter on ids straight to the
few pages it needs, and lengths can be read without touching a token. Ids are
dictionary encoded: a vocabulary of 50,000 takes 16 bits per id before compression.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentalytics.operators.lineage import cut

CACHED_CHUNKS = 500_000
PIECES_PER_TEXT = 50  # the tokenizer takes more time for each word of a long text
SPACE = "\u0120"  # how byte-level vocabularies write a space


class TextEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, calling it once for each distinct word.

    Such a tokenizer never joins text across a space that stands between two
    other characters, so texts are cut there and the ids of each piece are kept.
    Texts with a run of white space at a cut, or with one of the tokenizer's special
    tokens, are encoded whole. New pieces are
    encoded many at a time, as one text each: a token that starts with a space
    starts a piece, as no piece holds a second space.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes | None] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.starts = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, new: list[str]) -> None:
        """Keep the ids of pieces that follow a space; None for those next to more white space."""
        solid = [c for c in new if c and not c[0].isspace() and not c[-1].isspace()]
        self.known.update(dict.fromkeys(new))
        groups = [solid[i:i + PIECES_PER_TEXT] for i in range(0, len(solid), PIECES_PER_TEXT)]
        for group, ids in zip(groups, self._encode([" " + " ".join(g) for g in groups])):
            at = np.flatnonzero(self.starts[np.frombuffer(ids, "<u4")]) * 4
            bounds = [*at.tolist(), len(ids)]
            self.known.update(zip(group, [ids[i:j] for i, j in zip(bounds, bounds[1:])], strict=True))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        cuts = [t.split(" ") for t in texts]
        self._learn([c for c in set().union(*(pieces[1:] for pieces in cuts)) if c not in self.known])
        found = []
        for text, pieces, first in zip(texts, cuts, self._encode([pieces[0] for pieces in cuts])):
            try:
                if len(pieces) > 1 and (not pieces[0] or pieces[0][-1].isspace()) or any(s in text for s in self.special):
                    raise TypeError
                found.append(first + b"".join(map(self.known.__getitem__, pieces[1:])))
            except TypeError:
                found.append(self._encode([text])[0])
        return found


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder, with the pieces it knows, for all tasks of a worker process."""
    return TextEncoder(tokenizer_json)


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, text: str = "text",
                 doc_id: str = "doc_id", row_group_mb: int = 16, page_kb: int = 64) -> None:
    """Encode every text, append ``end_id`` and write rows (doc_id, row, n_tokens, token_ids) by ascending doc_id.

    A null text counts as empty and has the end id only. ``row`` orders rows that
    repeat an id; null ids come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encode = shared_encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                b = batch.slice(at, 1000)
                ids = [i + end for i in encode([t or "" for t in b.column(2).to_pylist()])]
                size = np.array([len(i) // 4 for i in ids])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()),
                    pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32)))
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(size, pa.int32()), lists],
                                                 ["doc_id", "row", "n_tokens", "token_ids"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    (rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
     .mapInArrow(run, f"doc_id {kind}, row long, n_tokens int, token_ids array<int>")
     .write.option("compression", "zstd").option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", row_group_mb << 20).option("parquet.page.size", page_kb << 10).parquet(path))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in a token folder: doc_id, start, n_tokens and ids_crc32.

    ``start`` is the number of ids of all documents before it. Only totals of
    files meet on the driver. ``ids_crc32`` is the CRC-32 of the ids as
    little-endian 32-bit numbers.
    """
    def run(batches):
        for b in batches:
            ids = b.column(4)
            values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            at = ids.offsets.to_numpy()
            crc = [zlib.crc32(values[i:j]) for i, j in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([*b.columns[:4], pa.array(crc, pa.int64())],
                                             ["doc_id", "row", "n_tokens", "file", "ids_crc32"])

    stored = spark.read.parquet(path)
    rows = cut(stored.select("doc_id", "row", F.col("n_tokens").cast("long"), "_metadata.file_name", "token_ids").mapInArrow(
        run, f"doc_id {stored.schema['doc_id'].dataType.simpleString()}, row long, n_tokens long, file string, ids_crc32 long"))
    first = F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id", "row"))
    files = rows.groupBy("file").agg(first.alias("first"), F.sum("n_tokens").alias("n")).orderBy("first").collect()
    starts = np.cumsum([0, *(f["n"] for f in files)]).tolist()
    before = spark.createDataFrame([(f["file"], s) for f, s in zip(files, starts)], "file string, before long")
    earlier = Window.partitionBy("file").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(F.broadcast(before), "file").select(
        "doc_id", (F.col("before") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")
