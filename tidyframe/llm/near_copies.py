"""Documents that share most of their word shingles, found by a chosen-path join.

Sets of shingles are split again and again: a set goes to the nodes that it chooses by
some of its minimum hashes, so that similar sets choose the same nodes.  A node that
holds few sets compares them all; a larger one splits further.  Runs from the root are
repeated until a similar pair meets as often as asked for.  The comparison within a node
uses short sketches; what may be similar forms candidate groups, and the exact Jaccard
similarity of every two sets of a group decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.blocks import NO_ID, pick_rows, read_block, write_blocks
from tidyframe.llm.components import components, local_components
from tidyframe.llm.shingles import min_hashes, set_names, shingle_sets
from tidyframe.llm.words import mix, slices
from tidyframe.sources.tables import write_snapshot
from tidyframe.workspace import fresh_path

SIMILARITY = 0.8
# Share of the similar pairs that meet in some run, even if their nodes split as often as they can.
RECALL = 0.98
_HASHES = 64
# A sketch is this much below the similarity of its sets in fewer than one case in ten thousand.
_SKETCH_ERROR = 0.2
_NODE_SETS = 256
_LONGEST_PATH = 6
# Share of the sets in a node that go on to two nodes instead of one.
_TWICE = 0.25
# Text that is split into shingles at once; hashes take many times its size.
_TEXT_BYTES = 1 << 20
# Sets that are compared exactly at once: those of one or two parts of a candidate group.
_PART_SETS = 256


def runs_for(recall: float, similarity: float) -> int:
    """How many runs from the root it takes for a share ``recall`` of the pairs with ``similarity`` to meet.

    Two sets choose the same node with the probability of their similarity, so the pair
    lives on from node to node as a branching process does.
    """
    meets = 1.0
    for _ in range(_LONGEST_PATH - 1):
        once = similarity * meets
        meets = (1 - _TWICE) * once + _TWICE * (1 - (1 - once) ** 2)
    missed = 1 - similarity * meets
    return max(math.ceil(math.log(1 - recall) / math.log(missed)), 1) if missed > 0 else 1


def _describe(blocks: DataFrame) -> DataFrame:
    """A row for each document: block, row, doc_id, name (of its shingle set), size, sketch and print.

    The sketch has the set's minimum hashes, and the print, for comparisons, a byte of each.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, raw in zip(batch.column("block").to_pylist(), batch.column("docs")):
                ids, texts = read_block(raw)
                for at, end in slices(texts, _TEXT_BYTES):
                    shingles, bounds = shingle_sets(texts.slice(at, end - at))
                    sketches = min_hashes(shingles, bounds, _HASHES)
                    columns = {
                        "block": pa.array(np.full(end - at, number)),
                        "row": pa.array(np.arange(at, end)),
                        "doc_id": ids.slice(at, end - at),
                        "name": pa.array(set_names(shingles, bounds).view(np.int64)),
                        "size": pa.array(np.diff(bounds)),
                        "sketch": _packed(sketches),
                        "print": _packed(sketches.astype(np.uint8)),
                    }
                    yield pa.RecordBatch.from_pydict(columns)

    columns = "block long, row long, doc_id long, name long, size long, sketch binary, print binary"
    return blocks.mapInArrow(describe, columns)


def _packed(rows: np.ndarray) -> pa.Array:
    width = rows.dtype.itemsize * rows.shape[1]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def _unpacked(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, _HASHES)


def _choose(sets: DataFrame, runs: int) -> DataFrame:
    """The nodes that each set (columns node, name, sketch) goes to next: node, name.

    From the root (NULL) there is one for each run.  A node leads to one more or, in one
    of four cases, to two, which makes up for the similar pairs that a split parts.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches, rows = _unpacked(batch.column("sketch"), np.uint32), np.arange(batch.num_rows)
            root = batch.column("node").null_count == batch.num_rows
            node = batch.column("node").fill_null(0).to_numpy().view(np.uint64)
            for turn in range(runs if root else 2):
                goes = rows if root or turn == 0 else rows[mix(node, 31) % np.uint64(round(1 / _TWICE)) == 0]
                place = mix(node[goes], 40 + turn)
                hashes = sketches[goes, (place % np.uint64(_HASHES)).astype(np.int64)]
                chosen = mix(place ^ hashes.astype(np.uint64), 32).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(chosen), batch.column("name").take(goes)], ["node", "name"])

    return sets.select("node", "name", "sketch").mapInArrow(choose, "node long, name long")


def _compare_prints(members: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join the sets of each node that may be similar; members: node, name, print."""
    least = int(np.ceil((similarity - _SKETCH_ERROR) * _HASHES))

    def links(rows: pa.Table) -> pa.RecordBatch:
        node, names, prints = rows["node"].to_numpy(), rows["name"].to_numpy(), _unpacked(rows["print"], np.uint8)
        pairs, at, apart = [np.zeros((2, 0), np.int64)], np.arange(len(node)), 1
        while len(at := at[at + apart < len(node)]) and len(at := at[node[at] == node[at + apart]]):
            similar = at[(prints[at] == prints[at + apart]).sum(axis=1) >= least]
            pairs.append(np.stack([similar, similar + apart]))
            apart += 1
        label = local_components(len(node), *np.concatenate(pairs, axis=1))
        linked = np.flatnonzero(label != np.arange(len(node)))
        return pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[label[linked]])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            node = batch.column("node").to_numpy()
            # The last node may go on in the next batch.
            last = int(np.searchsorted(node, node[-1]))
            if last:
                yield links(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield links(pa.Table.from_batches(held))

    return members.repartition("node").sortWithinPartitions("node").mapInArrow(compare, "a long, b long")


def _candidate_links(sets: DataFrame, similarity: float, runs: int) -> DataFrame:
    """Links (a, b) between names of sets that may be similar."""
    spark = sets.sparkSession

    def written(df: DataFrame) -> DataFrame:
        return write_snapshot(df, fresh_path(spark, "path-nodes"))

    found, prints = [], sets.select("name", "print")
    members = written(_choose(sets.withColumn("node", F.lit(None).cast("long")), runs))
    for step in range(_LONGEST_PATH):
        sizes = written(members.groupBy("node").count().where("count > 1"))
        shared = members.join(sizes, "node")
        found.append(shared.where(F.col("count") <= _NODE_SETS).select("node", "name"))
        large = shared.where(F.col("count") > _NODE_SETS).select("node", "name")
        if sizes.where(F.col("count") > _NODE_SETS).isEmpty():
            break
        if step + 1 == _LONGEST_PATH:
            # Sets that agree on a whole path go to the exact comparison without another look.
            first = written(large.groupBy("node").agg(F.min("name").alias("b")))
            same = large.join(first, "node").select(F.col("name").alias("a"), "b")
            return _compare_prints(reduce(DataFrame.union, found).join(prints, "name"), similarity).union(same)
        if step == 0:
            # Few sets go on from here, so later rounds do not read the others again.
            sets = written(sets.join(large.select("name").distinct(), "name", "left_semi"))
        members = written(_choose(large.join(sets, "name"), runs))
    return _compare_prints(reduce(DataFrame.union, found).join(prints, "name"), similarity)


def _exact_links(blocks: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Compare every two sets of each candidate group: name, links (documents of similar sets), other.

    ``groups`` has block, row, name, copies, group and parts.  A group is dealt to parts, and
    every two parts meet in a task.  ``other`` leads to the smallest set within reach there.
    """
    columns = "group long, part long, parts long, name long, copies long, shingles binary"

    def sets_of(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        wanted = wanted.sort_by("row")
        texts = read_block(docs["docs"][0])[1].take(wanted["row"].combine_chunks())
        shingles, bounds = shingle_sets(texts)
        parts = wanted["parts"].to_numpy()
        part = (mix(wanted["name"].to_numpy(), 51) % parts.astype(np.uint64)).astype(np.int64)
        packed = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        found = [wanted["group"], pa.array(part), wanted["parts"], wanted["name"], wanted["copies"]]
        return pa.table([*found, pa.array(packed, pa.binary())], columns.replace(",", "").split()[::2])

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        sizes = np.array([len(s) // 8 for s in rows["shingles"].to_pylist()])
        shingles = np.frombuffer(b"".join(rows["shingles"].to_pylist()), np.uint64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        first = np.diff(shingles, prepend=~shingles[:1]) != 0
        column = np.cumsum(first) - 1
        held = np.bincount(column)[column] > 1
        owner, column = owner[held], column[held]
        starts = np.flatnonzero(np.diff(column, prepend=-1))
        shared = np.zeros((len(sizes), len(sizes)), np.float32)
        for low in range(0, len(starts), 4096):
            end = starts[low + 4096] if low + 4096 < len(starts) else len(column)
            at = slice(starts[low], end)
            matrix = np.zeros((len(sizes), 4096), np.float32)
            matrix[owner[at], np.cumsum(np.diff(column[at], prepend=column[starts[low]]) != 0)] = 1
            shared += matrix @ matrix.T
        similar = shared * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-6 * (1 + sizes)
        np.fill_diagonal(similar, False)
        part = rows["part"].to_numpy()
        if key[1].as_py() != key[2].as_py():
            similar &= part[:, None] != part
        label = local_components(len(sizes), *np.nonzero(np.triu(similar)))
        names = rows["name"].to_numpy()
        links = similar @ rows["copies"].to_numpy()
        return pa.table({"name": names, "links": links, "other": names[label]})

    sets = blocks.groupBy("block").cogroup(groups.groupBy("block")).applyInArrow(sets_of, columns)
    met = sets.withColumn("with", F.explode(F.expr("sequence(0, parts - 1)")))
    met = met.withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with"))
    met = met.select("group", "low", "high", "part", "name", "copies", "shingles")
    return met.groupBy("group", "low", "high").applyInArrow(compare, "name long, links long, other long")


def similar_rows(blocks: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """A row for each document in ``blocks``: block, row, doc_id, class_id, n_links and kept.

    ``kept`` is true for one document of each class, the first by id and then by place.
    """
    spark = blocks.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        return write_snapshot(df, fresh_path(spark, name))

    rows = written(_describe(blocks), "shingle-sketches")
    place = F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "block", "row")
    full = rows.where("size > 0")
    sets = full.groupBy("name").agg(
        F.min(place).alias("first"), F.count("*").alias("copies"), F.first("sketch").alias("sketch"), F.first("print").alias("print")
    )
    sets = written(sets, "shingle-sets")
    groups = components(_candidate_links(sets.select("name", "sketch", "print"), similarity, runs_for(recall, similarity)))
    groups = written(groups.withColumnsRenamed({"node": "name", "component": "group"}), "candidate-groups")
    parts = F.ceil(F.count("*") / _PART_SETS).alias("parts")
    groups = groups.join(written(groups.groupBy("group").agg(parts), "group-parts"), "group")
    groups = groups.join(sets, "name").select("first.block", "first.row", "name", "copies", "group", "parts")
    links = written(_exact_links(blocks, groups, similarity), "exact-links")
    classes = components(links.select(F.col("name").alias("a"), F.col("other").alias("b")))
    classes = sets.drop("sketch", "print").join(classes, F.col("name") == F.col("node"), "left")
    classes = written(classes.select("name", "first", "copies", F.coalesce("component", "name").alias("class")), "classes")
    heads = written(classes.groupBy("class").agg(F.min("first").alias("head")), "class-heads")
    others = links.groupBy("name").agg(F.sum("links").alias("links"))
    classes = classes.join(heads, "class").join(others, "name", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    classes = written(classes.select("name", "head", n_links.alias("n_links")), "set-classes")
    class_id = F.when(F.col("head.id") < NO_ID, F.col("head.id"))
    kept = (F.col("block") == F.col("head.block")) & (F.col("row") == F.col("head.row"))
    found = full.drop("sketch", "print").join(classes, "name")
    found = found.select("block", "row", "doc_id", class_id.alias("class_id"), "n_links", kept.alias("kept"))
    alone = rows.where("size = 0").select(
        "block", "row", "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long"), F.lit(True)
    )
    return found.union(alone)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Class of near duplicates of every document: doc_id, class_id, n_links.

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles
    is at least ``similarity``; ``n_links`` counts the other documents that one is linked
    with, and ``class_id`` is the smallest id within reach over links.  Words are runs of
    letters, combining marks and digits, in lower case.  At least a share ``recall`` of the
    pairs is found, and every pair of equal sets.  A text with fewer than five words has one
    shingle, and one without words (or NULL) is linked with nothing.  Each of several rows
    with one id counts by itself; a NULL id takes part and counts as larger than all others.
    """
    found = similar_rows(write_blocks(docs.select("doc_id", "text")), similarity, recall)
    return found.select("doc_id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``docs`` with only the first document, by id, of each class of near duplicates."""
    blocks = write_blocks(docs)
    return pick_rows(blocks, similar_rows(blocks, similarity, recall).where("kept"), docs.schema)
