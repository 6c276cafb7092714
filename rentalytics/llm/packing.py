"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents longer than the longest permitted sequence are cut into pieces of that
length and a rest. Pieces are dealt out to tasks in groups of bounded size. In
each group the longest piece comes first and goes into the open sequence that it
fills best. If none has room, a new sequence is opened: each permitted length is
tried out with the pieces still to come, and the one that costs least for each
word placed is taken. In the end every sequence shrinks to the shortest permitted
length that holds what it contains.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.llm.places import told_apart
from rentalytics.llm.text import word_count
from rentalytics.operators.lineage import cut

LENGTHS = (512, 1024, 2048, 4096, 8192)


def attention_cost(length: int) -> float:
    """Relative cost of a sequence: a part for each position and one for each pair of them."""
    return length * (1 + length / 65536)


def _opened(at: int, negated: list[int], lengths: Sequence[int], cost: Callable[[int], float]) -> int:
    """The permitted length to open for piece ``at`` of the falling piece lengths (given negated)."""
    best = None
    for length in lengths:
        room, k = length + negated[at], at + 1
        if room < 0:
            continue
        while room and (k := bisect_left(negated, -room, k)) < len(negated):
            room, k = room + negated[k], k + 1
        best = min(best or (float("inf"), 0), (cost(length) / (length - room), length))
    return best[1]


def pack(pieces: Sequence[int], lengths: Sequence[int] = LENGTHS,
         cost: Callable[[int], float] = attention_cost) -> tuple[list[int], list[int], list[int]]:
    """Place falling, positive piece lengths: the sequence and offset of each, and each sequence's final length."""
    lengths = sorted(lengths)
    negated = [-p for p in pieces]
    used: list[int] = []
    spare: dict[int, list[int]] = {}  # sequences by free room
    rooms: list[int] = []
    sequence, offset = [], []
    for at, piece in enumerate(pieces):
        k = bisect_left(rooms, piece)
        if k < len(rooms):
            room = rooms[k]
            s = spare[room].pop()
            if not spare[room]:
                del spare[room], rooms[k]
        else:
            room, s = _opened(at, negated, lengths, cost), len(used)
            used.append(0)
        sequence.append(s)
        offset.append(used[s])
        used[s] += piece
        if room := room - piece:
            if room not in spare:
                insort(rooms, room)
                spare[room] = []
            spare[room].append(s)
    return sequence, offset, [lengths[bisect_left(lengths, u)] for u in used]


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS,
                   cost: Callable[[int], float] = attention_cost, text: str = "text", doc_id: str = "doc_id",
                   length: str | None = None, group_pieces: int = 20_000) -> DataFrame:
    """One row per piece: sequence_id, capacity, offset, doc_id, piece, start and length.

    A document's length is its words and an end mark, or column ``length`` if
    given, such as a number of tokens; null counts as 0. Piece ``piece`` covers
    ``length`` positions of the document from ``start``, and lies at ``offset`` in
    its sequence, of ``capacity`` positions. No position is lost or repeated.
    Documents of length 0 have no pieces, repeated rows are packed one by one,
    and an empty table gives an empty result. How the input is split into files
    changes nothing.
    """
    longest = max(lengths)
    size = F.coalesce(F.col(length), F.lit(0)).cast("long") if length else word_count(F.col(text)) + 1
    sized = cut(told_apart(docs.select(F.col(doc_id).alias("doc_id"), size.alias("size")).where("size > 0")))
    pieces = sized.withColumn("mark", F.xxhash64("doc_id", "size", "copy")).select(
        "doc_id", "mark", "size", F.explode(F.sequence(F.lit(0), F.expr(f"int((size - 1) div {longest})"))).alias("piece"))
    pieces = pieces.withColumn("start", F.col("piece").cast("long") * longest).withColumn(
        "length", F.least(F.lit(longest), F.col("size") - F.col("start")))
    groups = -(-pieces.count() // group_pieces) or 1

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "mark", "piece"], ascending=[False, True, True])
        sequence, offset, final = pack(pdf["length"].tolist(), lengths, cost)
        return pd.DataFrame({"sequence_id": [int(pdf["part"].iloc[0]) << 32 | s for s in sequence],
                             "capacity": [final[s] for s in sequence], "offset": offset, "doc_id": pdf["doc_id"].values,
                             "piece": pdf["piece"].values, "start": pdf["start"].values, "length": pdf["length"].values})

    kind = docs.schema[doc_id].dataType.simpleString()
    return pieces.withColumn("part", F.pmod(F.xxhash64("mark", "piece"), F.lit(groups))).groupBy("part").applyInPandas(
        run, f"sequence_id long, capacity int, offset int, doc_id {kind}, piece int, start long, length long")
