"""Document fingerprints by one-permutation MinHash, in Spark expressions only.

Every shingle of five words is hashed once. The top eight bits of a hash choose
one of 256 bins, and each bin keeps its least hash. A bin that no shingle hit
takes the value of another, tried in an order of its own that visits every bin,
so any two texts fill such a bin from the same place if they can. Of each value
the low four bits are stored, as one hexadecimal digit. Two unlike values share
these bits one time in 16; the likeness corrects for that.

A text of fewer than five words is a single shingle. A text without words, or a
null one, has the empty fingerprint, which is like itself and unlike all others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.llm.text import SPACE

BINS, BIN_BITS, KEPT_BITS = 256, 8, 4
SHIFT = 64 - BIN_BITS
REST = (1 << SHIFT) - 1
STRIDE = 167  # odd, so its multiples by powers of two span all bins


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _filled_from(bins: Column, offset: int) -> Column:
    """``bins`` with each empty one filled from the bin ``offset`` away; eight such steps lead to every other bin."""
    return _let(bins, lambda b: F.transform(b, lambda v, i: F.coalesce(v, F.get(b, i.bitwiseXOR(F.lit(offset))))))


def fingerprint(text: Column, shingle: int = 5) -> Column:
    """The fingerprint of a text, 256 hexadecimal digits, or an empty string without words."""
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r")), SPACE)
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    shingles = _let(hashed, lambda h: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - shingle, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(shingle)])))
    # The largest hash of each bin marks where it ends, so that after sorting every bin has a first value.
    ends = F.lit([(b << SHIFT) | REST for b in range(-BINS // 2, BINS // 2)])

    def bin_of(h: Column) -> Column:
        return F.shiftright(h, SHIFT)

    least = _let(F.sort_array(F.concat(shingles, ends)), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(s, i - 1)))))
    kept = F.transform(least, lambda h: F.when(h.bitwiseAND(F.lit(REST)) != REST, h.bitwiseAND(F.lit((1 << KEPT_BITS) - 1))))
    for step in range(BIN_BITS):
        kept = _filled_from(kept, (STRIDE << step) % BINS)
    digits = F.array_join(F.transform(kept, lambda v: F.substring(F.lit("0123456789abcdef"), v.cast("int") + 1, F.lit(1))), "")
    return F.when(F.length(F.btrim(text, F.lit(" \t\n\v\f\r"))) > 0, digits).otherwise("")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, from 0 to 1."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))))
    chance = 1 / (1 << KEPT_BITS)
    corrected = F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(corrected)


def _with_next(docs: DataFrame, group_rows: int) -> DataFrame:
    """``docs`` (doc_id, text, print) with next_text and next_print, those of the next larger id; the last has the first.

    Documents are dealt out by ranges of ids. The first of each range also goes to
    the range before, so every document finds its successor beside it.
    """
    ids = docs.select("doc_id", F.col("doc_id").cast("double").alias("place"))
    ranges = -(-ids.count() // group_rows) or 1
    inner = ids.approxQuantile("place", [k / ranges for k in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    split = Bucketizer(splits=[-float("inf"), *sorted(set(inner)), float("inf")] if inner else [-float("inf"), 0.0, float("inf")],
                       inputCol="place", outputCol="range", handleInvalid="keep")
    firsts = split.transform(ids).groupBy("range").agg(F.min("doc_id").alias("first")).orderBy("range").collect()
    before = docs.sparkSession.createDataFrame(
        [(f["first"], firsts[k - 1]["range"], k == 0) for k, f in enumerate(firsts)],
        f"first {docs.schema['doc_id'].dataType.simpleString()}, before double, around boolean")
    placed = split.transform(docs.withColumn("place", F.col("doc_id").cast("double"))).join(
        F.broadcast(before), F.col("doc_id").eqNullSafe(F.col("first")), "left")
    own = F.struct("range", F.lit(0).alias("late"))
    guest = F.struct(F.col("before").alias("range"), F.when(F.col("around"), 2).otherwise(1).alias("late"))
    dealt = placed.withColumn("at", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    order = Window.partitionBy("at.range").orderBy("at.late", "doc_id", "print")
    return (dealt.select("at", "doc_id", "text", "print", F.lead("text").over(order).alias("next_text"),
                         F.lead("print").over(order).alias("next_print")).where("at.late = 0").drop("at"))


def edit_check(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", group_rows: int = 2000) -> DataFrame:
    """Fingerprints of all documents beside those of an edited version, to see how likeness follows edits.

    The edited text keeps the first half and continues with as much of the next
    document, by ascending id, as the second half was long. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness
    to the edited text) and near_next (likeness to the next document). Ids are
    numbers; rows that repeat an id follow each other by fingerprint, and an empty
    table gives an empty result.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pairs = _with_next(own.withColumn("print", fingerprint(F.col("text"))), group_rows)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    return (pairs.withColumn("edited", edited).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
            .select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    F.col("print").alias("fingerprint"), "edited_fingerprint",
                    likeness(F.col("print"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("print"), F.col("next_print")).alias("near_next")))
