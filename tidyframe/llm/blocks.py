"""Documents in blocks, and questions that all blocks ask about their contents at once.

A block is a Parquet row with the ids and texts of some megabytes of documents.  A
job lists 64-bit names for parts of a block (phrases, windows of words); Spark
deals the names out by value, each group compares all owners of a name, and every
block gets one answer for each name it listed.  A block lists a name once, with one owner,
even if all its documents hold it, and names travel without their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyframe.llm.words import bound_batches, slices
from tidyframe.workspace import fresh_path

BLOCK_BYTES = 4 << 20
# Names that one group compares, about.
_GROUP_NAMES = 1 << 20
# Stands for a missing id, which counts as larger than any other.
NO_ID = np.iinfo(np.int64).max

Names = tuple[np.ndarray, np.ndarray]


def write_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write all rows and columns of ``docs`` as blocks: block, n_bytes (of ``text``), docs (compressed Arrow data)."""
    bound_batches(docs.sparkSession)
    columns = "block long, n_bytes long, docs binary"
    path = fresh_path(docs.sparkSession, "document-blocks")
    text = docs.columns.index("text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, end in slices(batch.column(text), block_bytes):
                part = batch.slice(at, end - at)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(part)
                size = pc.sum(pc.binary_length(part.column(text))).as_py() or 0
                packed = [pa.array([number]), pa.array([size]), pa.array([sink.getvalue().to_pybytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(packed, ["block", "n_bytes", "docs"])
                number += 1

    docs.mapInArrow(pack, columns).write.parquet(path)
    return docs.sparkSession.read.schema(columns).parquet(path)


def block_table(raw: pa.Scalar) -> pa.Table:
    """The rows of a block."""
    with pa.ipc.open_stream(raw.as_buffer()) as stream:
        return stream.read_all().combine_chunks()


def read_block(raw: pa.Scalar) -> tuple[pa.Array, pa.Array]:
    """The ids and the texts (NULL as empty) of a block."""
    table = block_table(raw)
    ids, texts = (pa.concat_arrays([pa.array([], table[c].type), *table[c].chunks]) for c in ("doc_id", "text"))
    return ids.cast(pa.int64()), pc.fill_null(texts.cast(pa.string()), "")


def pick_rows(blocks: DataFrame, rows: DataFrame, schema: StructType, listed: bool = True) -> DataFrame:
    """The rows of ``blocks``, with the columns of ``schema``, that ``rows`` lists by ``block`` and ``row``; or the others."""

    def pick(docs: pa.Table, rows: pa.Table) -> pa.Table:
        table = block_table(docs["docs"][0])
        chosen = np.full(len(table), not listed)
        chosen[rows["row"].to_numpy()] = listed
        return table.filter(pa.array(chosen))

    return blocks.groupBy("block").cogroup(rows.select("block", "row").groupBy("block")).applyInArrow(pick, schema)


def group_count(blocks: DataFrame) -> int:
    """How many groups the names of ``blocks`` are dealt to: more for more text, and some for every shuffle partition."""
    size = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return max(size // (5 * _GROUP_NAMES), 4 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def first_owners(names: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct names, ascending, the smallest owner of each, and for every given name its place among them."""
    found, place = np.unique(names, return_inverse=True)
    smallest = np.full(len(found), NO_ID)
    np.minimum.at(smallest, place, owners)
    return found, smallest, place


def _group_of(names: np.ndarray, groups: int) -> np.ndarray:
    return ((names >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def deal_names(block: int, names: np.ndarray, owners: np.ndarray, groups: int) -> pa.RecordBatch:
    """One row for each group that gets names of ``block``: group, block, names, owners.

    ``names`` ascend and are distinct, so that a group gets a name once for each block, however
    many documents there hold it.
    """
    group = _group_of(names, groups)
    first = np.flatnonzero(np.diff(group, prepend=-1))
    offsets = pa.array(np.append(first, len(group)) * 8, pa.int32()).buffers()[1]
    packed = [
        pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, offsets, pa.py_buffer(values)])
        for values in (names, owners.astype(np.int64))
    ]
    rows = [pa.array(group[first]), pa.array(np.full(len(first), block, np.int64)), *packed]
    return pa.RecordBatch.from_arrays(rows, ["group", "block", "names", "owners"])


NAME_COLUMNS = "group long, block long, names binary, owners binary"


def answer(dealt: DataFrame, question: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Answer ``question`` for every dealt name: block, group, answers (a bit for each name, in order).

    ``question`` gets the owner of each name and the smallest and largest owner of equal names.
    """

    def compare(table: pa.Table) -> pa.Table:
        sizes = pc.binary_length(table["names"]).to_numpy() // 8
        names, owners = (
            np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("names", np.uint64), ("owners", np.int64))
        )
        order = np.argsort(names)
        first = np.flatnonzero(np.concatenate([[True], np.diff(names[order]) != 0]))
        counts = np.diff(np.append(first, len(names)))
        smallest, largest = np.empty_like(owners), np.empty_like(owners)
        smallest[order] = np.repeat(np.minimum.reduceat(owners[order], first), counts)
        largest[order] = np.repeat(np.maximum.reduceat(owners[order], first), counts)
        found = question(owners, smallest, largest)
        ends = np.cumsum(sizes)
        bits = [np.packbits(found[e - n : e]).tobytes() for n, e in zip(sizes.tolist(), ends.tolist())]
        return pa.table({"block": table["block"], "group": table["group"], "answers": pa.array(bits, pa.binary())})

    return dealt.groupBy("group").applyInArrow(compare, "block long, group long, answers binary")


def collect_answers(names: np.ndarray, groups: int, answers: pa.Table) -> np.ndarray:
    """The answers for the names of a block that ``deal_names`` got."""
    bits = dict(zip(answers["group"].to_pylist(), answers["answers"].to_pylist()))
    present, counts = np.unique(_group_of(names, groups), return_counts=True)
    found = [np.unpackbits(np.frombuffer(bits[k], np.uint8), count=n) for k, n in zip(present.tolist(), counts.tolist())]
    return np.concatenate([np.zeros(0, np.uint8), *found]).astype(bool)
