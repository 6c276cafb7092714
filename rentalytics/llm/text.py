"""Text conventions that the corpus operators share.

Words are maximal runs of characters other than ASCII white space. A null text
counts as an empty one.
"""

from __future__ import annotations

from functools import cached_property, lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as a long, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def folded(texts: pa.Array) -> pa.Array:
    """``texts`` with A-Z in lower case and nulls as empty texts."""
    return pc.fill_null(pc.ascii_lower(texts), "")


def unused(df: DataFrame, name: str) -> str:
    """``name``, extended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def extended(df: DataFrame, name: str, kind: DataType) -> StructType:
    """The schema of ``df`` with one more column."""
    return StructType([*df.schema.fields, StructField(name, kind)])


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = width - size
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full((1 << bits) - 1, base, np.uint64)))


class WordHashes:
    """A text's words, joined by single spaces in ``body``, with hashes of any number of them in a row."""

    def __init__(self, text: str | None) -> None:
        self.body = b" ".join((text or "").encode().split())  # for bytes, white space is ASCII only
        self.data = np.frombuffer(self.body, np.uint8)
        spaces = np.flatnonzero(self.data == 32)
        self.start, self.stop = np.append(0, spaces + 1), np.append(spaces, len(self.data))
        self.count = len(self.start) if self.body else 0

    @cached_property
    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        """The text read as digits of a number, summed up to each place, and what moves a sum back to the start."""
        bits = max(16, len(self.data).bit_length())
        sums = np.append(np.uint64(0), np.cumsum(self.data * _powers(BASE, bits)[:len(self.data)]))
        return sums, _powers(pow(BASE, -1, 1 << 64), bits)

    def hashes(self, width: int) -> np.ndarray:
        """A hash of every ``width`` words in a row."""
        sums, back = self._sums
        start = self.start[:self.count - width + 1]
        found = (sums[self.stop[width - 1:]] - sums[start]) * back[start]
        return (found ^ found >> np.uint64(32)) * MIX
