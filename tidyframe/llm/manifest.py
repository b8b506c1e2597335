"""A hash tree over a dataset: one root for all rows, and a proof for each row.

Every row's values give a leaf.  The leaves of a part (here a language), in order of their id,
are hashed in twos level by level to a subroot, and the subroots in turn to the root.  Whoever
knows the root can check one row with its siblings alone, without the other rows.

Trees of any size stay cheap because only every ``STORED_LEVELS``-th level is written.  The
levels between are computed twice: once to reach the next stored level, and again for the
proofs, when the nodes below one stored node are read together, its missing levels are hashed
anew, the siblings are handed out and the rest is forgotten.  Such a subtree has at most
2 ** ``STORED_LEVELS`` nodes, whatever the size of its part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.sources.tables import write_snapshot
from tidyframe.workspace import fresh_path

STORED_LEVELS = 8
# A step of a proof is one letter, where the sibling stands, and the sibling's digest.
_NONE, _LEFT, _RIGHT = "-", "<", ">"
_STEP = 65


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (lowercase hex) of a row's values: each ``-`` if NULL, else its UTF-8 size, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def _digest(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _height(nodes: int, most: int) -> int:
    """Levels above ``nodes`` nodes of a part until one is left, or until the next stored level."""
    return min((nodes - 1).bit_length(), most)


def _levels(digests: list[str], height: int) -> list[list[str]]:
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        levels.append([_digest(below[k : k + 2]) for k in range(0, len(below), 2)])
    return levels


def _steps(levels: list[list[str]], at: int) -> str:
    """The proof of node ``at`` of the lowest level up to the highest one."""
    steps = []
    for level in levels[:-1]:
        other = at ^ 1
        steps.append(_NONE.ljust(_STEP) if other == len(level) else (_LEFT if other < at else _RIGHT) + level[other])
        at >>= 1
    return "".join(steps)


def siblings(proof: str) -> list[str]:
    """The digests that a proof holds, from the leaf up."""
    return [proof[k + 1 : k + _STEP] for k in range(0, len(proof), _STEP) if proof[k] != _NONE]


def fold(leaf: str, proof: str) -> str:
    """The root that follows from a leaf and its proof."""
    for k in range(0, len(proof), _STEP):
        side, other = proof[k], proof[k + 1 : k + _STEP]
        leaf = _digest({_NONE: (leaf,), _LEFT: (other, leaf), _RIGHT: (leaf, other)}[side])
    return leaf


@dataclass(frozen=True)
class Tree:
    """The stored levels of the trees of all parts, from the leaves up; the last holds a node per part.

    Each level has the columns part, place (from 0 within the part), nodes (their number in the part) and digest.
    """

    levels: list[DataFrame]
    stored_levels: int


def _number(nodes: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Write ``nodes`` in order and give each its ``place`` in its part and the number of ``nodes`` there."""
    ordered = nodes.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    # The id holds the partition in its upper and the row in its lower bits, so it counts up within a part.
    ordered = ordered.withColumn("id", F.monotonically_increasing_id())
    written = write_snapshot(ordered, fresh_path(nodes.sparkSession, name))
    shard = F.shiftrightunsigned("id", 33).alias("shard")
    runs = written.groupBy("part", shard).agg(F.min("id").alias("first"), F.count("*").alias("size"))
    earlier = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(earlier), F.lit(0))
    total = F.sum("size").over(Window.partitionBy("part")).alias("nodes")
    runs = runs.select("part", "shard", (before - F.col("first")).alias("shift"), total)
    placed = written.select("*", shard).join(runs, ["part", "shard"])
    return placed.withColumn("place", F.col("id") + F.col("shift")).drop("id", "shard", "shift")


def _subtrees(level: DataFrame, stored_levels: int) -> DataFrame:
    """One row for each node of the next stored level with the nodes below it, in order."""
    own = F.struct("place", *(c for c in level.columns if c not in ("part", "place", "nodes")))
    above = F.shiftright("place", stored_levels).alias("above")
    return level.groupBy("part", "nodes", above).agg(F.array_sort(F.collect_list(own)).alias("below"))


def grow_tree(leaves: DataFrame, order: Sequence[str], stored_levels: int = STORED_LEVELS) -> Tree:
    """Hash ``leaves`` (part, digest and other columns) in the given order within each part."""
    level = _number(leaves, [*order, "digest"], "manifest-leaves")
    levels = [level]
    most = level.agg(F.max("nodes")).first()[0] or 0

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, nodes, above, below = (c.to_pylist() for c in batch.columns)
            heights = [_height(n, stored_levels) for n in nodes]
            found = [_levels([x["digest"] for x in b], h)[-1][0] for b, h in zip(below, heights)]
            left = [-(-n >> h) for n, h in zip(nodes, heights)]
            found = [pa.array(part, pa.string()), pa.array(above), pa.array(left, pa.int64()), pa.array(found, pa.string())]
            yield pa.RecordBatch.from_arrays(found, ["part", "place", "nodes", "digest"])

    while most > 1:
        digests = levels[-1].select("part", "place", "nodes", "digest")
        next_level = _subtrees(digests, stored_levels).mapInArrow(tops, "part string, place long, nodes long, digest string")
        levels.append(write_snapshot(next_level, fresh_path(leaves.sparkSession, "manifest-level")))
        most = -(-most >> _height(most, stored_levels))
    return Tree(levels, stored_levels)


def prove(tree: Tree, tops: DataFrame) -> DataFrame:
    """The leaves of ``tree`` with a column ``proof``, and the columns of ``tops``.

    ``tops`` has a row per part: part, proof (what follows above its subroot) and other text columns to hand down.
    """
    handed = [c for c in tops.columns if c not in ("part", "proof")]
    found = tops.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(tree.levels[:-1]):
        groups = _subtrees(level, tree.stored_levels)
        above = found.select("part", F.col("place").alias("above"), "proof", *handed)
        own = [f for f in level.schema.fields if f.name not in ("part", "place", "nodes")]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own)
        names = ["part", "place", *(f.name for f in own), "proof", *handed]
        schema = f"part string, place long, {columns}, proof string" + "".join(f", `{c}` string" for c in handed)
        joined = groups.join(above, ["part", "above"]).select("part", "nodes", "below", "proof", *handed)
        found = joined.mapInArrow(_hand_down(names, handed, tree.stored_levels), schema)
    if len(tree.levels) == 1:
        found = tree.levels[0].drop("place", "nodes").join(tops, "part")
    return found.drop("place")


def _hand_down(names: list[str], handed: list[str], stored_levels: int):
    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, nodes, _, proof, *rest = (c[k].as_py() if c is not batch.column(2) else None for c in batch.columns)
                below = batch.column(2)[k].values
                levels = _levels(below.field("digest").to_pylist(), _height(nodes, stored_levels))
                size = len(below)
                found = [pa.array([part] * size, pa.string()), *below.flatten()]
                found.append(pa.array([_steps(levels, at) + proof for at in range(size)], pa.string()))
                yield pa.RecordBatch.from_arrays([*found, *(pa.array([r] * size, pa.string()) for r in rest)], names)

    return proofs


def build_manifest(leaves: DataFrame, stored_levels: int = STORED_LEVELS) -> DataFrame:
    """Hash all ``leaves`` to one root and prove each.

    ``leaves`` has the columns part (text), doc_id, leaf and others, which stay.  Parts come NULL first,
    then in order of their UTF-8 bytes; within a part leaves ascend by doc_id, NULL first, and rows with
    the same id by their leaf.  New columns: subroot, root and proof (see ``siblings`` and ``fold``).
    Repeated rows are leaves of their own; a part with one leaf has it as its subroot; an empty table
    gives an empty manifest.
    """
    # Joins need a part that is never NULL; a mark before all others keeps the order.
    key = F.coalesce(F.concat(F.lit("="), F.col("part")), F.lit(""))
    tree = grow_tree(leaves.withColumnRenamed("leaf", "digest").withColumn("part", key), ["doc_id"], stored_levels)
    subroots = tree.levels[-1].select(F.lit("").alias("part"), F.col("part").alias("of_part"), "digest")
    top = grow_tree(subroots, ["of_part"], stored_levels)
    root = top.levels[-1].select("part", F.lit("").alias("proof"), F.col("digest").alias("root"))
    tops = prove(top, root).select(F.col("of_part").alias("part"), "proof", F.col("digest").alias("subroot"), "root")
    proven = prove(tree, tops).withColumnRenamed("digest", "leaf")
    part = F.when(F.col("part") != "", F.expr("substring(part, 2)"))
    return proven.withColumn("part", part)


def check_proofs(proven: DataFrame, claimed: str) -> DataFrame:
    """``proven`` with ``proof_sha256``, the digest of each proof's siblings, and ``folded_root``, the root
    that follows from the leaf in column ``claimed``; both replace ``proof``."""
    kept = [c for c in proven.columns if c != "proof"]
    proven = proven.select(*kept, "proof")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in proven.schema.fields[:-1])
    names = [*kept, "proof_sha256", "folded_root"]

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            proofs = batch.column(len(kept)).to_pylist()
            leaves = batch.column(kept.index(claimed)).to_pylist()
            digests = pa.array([_digest(siblings(p)) for p in proofs], pa.string())
            roots = pa.array([fold(leaf, p) for leaf, p in zip(leaves, proofs)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], digests, roots], names)

    return proven.mapInArrow(checked, f"{fields}, proof_sha256 string, folded_root string")
