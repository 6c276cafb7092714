"""A Merkle manifest of a document table that shows which documents were changed.

Every document is a leaf. The leaves of a source, by ascending id, are hashed in
runs of 16, the results again in runs of 16, until one digest is left; the
digests of all sources form the same kind of tree above them.

A tree is built in aligned blocks of 4,096 nodes, each by one task, and the
blocks' digests are the leaves of the next, much smaller round. A changed leaf
makes a new version of the tree: only its ancestors are copied, first those
within its block and then those of the rounds above, whose untouched neighbours
reach the block as a few kilobytes. All else is shared with the original.

Nulls count as a value of their own, an empty text as another. Rows that repeat
an id are leaves beside each other, ordered by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalytics.llm.places import numbered
from rentalytics.operators.lineage import cut

FANOUT, HEIGHT = 16, 3
BLOCK = FANOUT ** HEIGHT
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, pos long, size long, digest string"
ABOVE = "tree string, pos long, above array<string>, subroot string"


def digest(joined: str) -> str:
    return hashlib.sha256(joined.encode()).hexdigest()


def leaf(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and itself, or a dash for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Tree:
    """One block of a tree, of which a changed leaf makes a version by copying its ancestors."""

    def __init__(self, leaves: list[str], size: int) -> None:
        """``size`` is the number of nodes of the whole tree at the height of ``leaves``."""
        self.levels = [leaves]
        while size > 1 and len(self.levels) <= HEIGHT:
            below, size = self.levels[-1], -(-size // FANOUT)
            self.levels.append([digest("".join(below[k:k + FANOUT])) for k in range(0, len(below), FANOUT)])

    def beside(self, at: int) -> list[str]:
        """What stands before and after the ancestors of leaf ``at`` in their runs, two texts for each level."""
        found = []
        for level in self.levels[:-1]:
            run = at - at % FANOUT
            found += ["".join(level[run:at]), "".join(level[at + 1:run + FANOUT])]
            at //= FANOUT
        return found


def version(changed: str, beside: Sequence[str]) -> str:
    """The root after a leaf became ``changed``: its ancestors are hashed anew, their neighbours are shared."""
    for before, after in zip(beside[::2], beside[1::2]):
        changed = digest(before + changed + after)
    return changed


def _block() -> Column:
    return F.expr(f"pos div {BLOCK}").alias("block")


def _rounds(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and the digests of their blocks, of the blocks of those and so on, up to one for each tree."""
    def rise(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("pos").to_pydict()
        size = nodes["size"][0]
        return pa.table({"tree": nodes["tree"][:1], "pos": [nodes["pos"][0] // BLOCK], "size": [-(-size // BLOCK)],
                         "digest": Tree(nodes["digest"], size).levels[-1]})

    rounds = [leaves]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
        rounds.append(cut(rounds[-1].select("tree", "pos", "size", "digest").groupBy("tree", _block()).applyInArrow(rise, NODE)))
    return rounds


def _surroundings(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carry ``above``, what surrounds the ancestors of the nodes of the last round, down to those of the first."""
    def descend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, over = nodes.sort_by("pos").to_pydict(), above.to_pylist()[0]
        tree = Tree(nodes["digest"], nodes["size"][0])
        return pa.table({"tree": nodes["tree"], "pos": nodes["pos"],
                         "above": pa.array([tree.beside(k) + over["above"] for k in range(len(nodes["pos"]))], pa.list_(pa.string())),
                         "subroot": [over["subroot"]] * len(nodes["pos"])})

    for nodes in reversed(rounds[:-1]):
        above = nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "pos")).applyInArrow(descend, ABOVE)
    return above


def changed_versions(docs: DataFrame, altered: Column, changes: Mapping[str, Column], columns: Sequence[str] = COLUMNS,
                     source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: what the manifest says of it before and after a change.

    Rows where ``altered`` is true get the values in ``changes``. Returns doc_id,
    leaf, subroot (of its source), root, proof_sha256 (digest of all neighbours on
    the way to the root), folded_root (the root that the changed, or else the
    original, leaf leads to) and verified, whether that is still the root. Every
    changed document is a version of its own. An empty table gives an empty result.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    altered_leaf = F.when(altered, leaf([changes.get(c, F.col(c)) for c in columns]))
    rows = docs.select(F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree"),
                       F.col(doc_id).alias("id"), leaf([F.col(c) for c in columns]).alias("digest"), altered_leaf.alias("changed"))
    leaves = numbered(rows, "tree", ["id", "digest"])
    rounds = _rounds(leaves)
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _rounds(cut(numbered(subroots, "tree", ["name"])))
    root = (upper[-1].select("digest").first() or [""])[0]
    no_texts = F.array().cast("array<string>")
    top = upper[-1].select("tree", "pos", no_texts.alias("above"), F.lit("").alias("subroot"))
    over = _surroundings(upper, top).select("pos", "above")
    above = upper[0].join(over, "pos").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), "above",
                                              F.col("digest").alias("subroot"))

    def prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, over = nodes.sort_by("pos"), above.to_pylist()[0]
        own, changed = nodes["digest"].to_pylist(), nodes["changed"].to_pylist()
        tree = Tree(own, nodes["size"][0].as_py())
        beside = [tree.beside(k) + over["above"] for k in range(len(own))]
        folded = [version(new or old, b) for new, old, b in zip(changed, own, beside)]
        return pa.table({"doc_id": nodes["id"], "leaf": own, "subroot": [over["subroot"]] * len(own), "root": [root] * len(own),
                         "proof_sha256": [digest("".join(b)) for b in beside], "folded_root": folded,
                         "verified": [f == root for f in folded]})

    blocks = leaves.groupBy("tree", _block())
    return blocks.cogroup(_surroundings(rounds[1:], above).groupBy("tree", "pos")).applyInArrow(
        prove, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")

