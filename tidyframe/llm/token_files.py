"""Token ids as compact binary blocks.

A corpus is cut into ranges of ascending document id.  Each range is written as
blocks of about ``block_tokens`` ids, one Parquet row per block, so files can lie
in any store that Spark writes to and a rerun task replaces its own output only:

* ``doc_ids`` and ``lengths``: the block's documents in order, and their numbers of ids;
* ``table``: the block's distinct token ids, the most frequent first (unsigned 32-bit);
* ``control``: two bits for every id, the number of data bytes of its rank less one, four to a byte;
* ``data``: the ranks in one to four little-endian bytes each.

Common ids thus take one byte.  Decoding looks up the four lengths of each
control byte in a table, sums them to positions, and looks up the ranks in ``table``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyframe.llm.tokens import append_end, encoder
from tidyframe.llm.words import bound_batches
from tidyframe.workspace import fresh_path

BLOCK_TOKENS = 1 << 22
_BLOCK_COLUMNS = (
    "shard int, block int, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "table binary, control binary, data binary"
)
# Number of data bytes of the four ids that a control byte describes.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Encode ids as (table, control, data)."""
    if len(ids) == 0:
        return b"", b"", b""
    counts = np.bincount(ids)
    table = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank_of = np.empty(len(counts), np.uint32)
    rank_of[table] = np.arange(len(table), dtype=np.uint32)
    ranks = rank_of[ids]
    lengths = np.ones(len(ids), np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        if len(table) > limit:
            lengths += ranks >= limit
    ends = np.cumsum(lengths, dtype=np.int64)
    data = np.empty(int(ends[-1]), np.uint8)
    starts = ends - lengths
    data[starts] = ranks & 255
    for k in range(1, int(lengths.max())):
        longer = lengths > k
        data[starts[longer] + k] = (ranks[longer] >> (8 * k)) & 255
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = lengths - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return table.tobytes(), control.tobytes(), data.tobytes()


def decode_ids(count: int, table: bytes, control: bytes, data: bytes) -> np.ndarray:
    """The ``count`` ids that ``encode_ids`` encoded."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    raw = np.frombuffer(data, np.uint8)
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = raw[starts].astype(np.uint32)
    for k in range(1, int(lengths.max()) if count else 0):
        longer = lengths > k
        ranks[longer] |= raw[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(table, "<u4")[ranks]


def write_token_files(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    path: str | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> str:
    """Encode the whole ``text`` of every row of ``docs``, add ``end_id`` to each, and write the blocks.

    Documents are written in ascending ``doc_id`` order (NULL first; rows with
    equal ids keep all their copies, next to each other).  A NULL text counts as
    empty and yields only ``end_id``; a text longer than a block gets a block of its
    own.  Other columns are ignored; an empty table gives an empty folder of
    blocks.  Returns the path, a fresh folder unless one is given.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    path = path or fresh_path(spark, "token-files")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            nonlocal number
            ids = np.concatenate([h[2] for h in held])
            table, control, data = encode_ids(ids)
            lengths = np.concatenate([h[1] for h in held])
            row = {
                "shard": pa.array([shard], pa.int32()),
                "block": pa.array([number], pa.int32()),
                "n_tokens": pa.array([len(ids)], pa.int64()),
                "doc_ids": pa.array([pa.concat_arrays([h[0] for h in held]).to_pylist()], pa.list_(pa.int64())),
                "lengths": pa.array([lengths.tolist()], pa.list_(pa.int64())),
                "table": pa.array([table], pa.binary()),
                "control": pa.array([control], pa.binary()),
                "data": pa.array([data], pa.binary()),
            }
            held.clear()
            number += 1
            return pa.RecordBatch.from_pydict(row)

        size = 0
        for batch in batches:
            offsets, ids = append_end(*encoder(vocabulary).encode(batch.column(1)), end_id)
            at = 0
            while at < batch.num_rows:
                end = int(np.searchsorted(offsets, offsets[at] + block_tokens - size, side="right")) - 1
                end = min(max(end, at if held else at + 1), batch.num_rows)
                if end > at:
                    held.append((batch.column(0).slice(at, end - at), np.diff(offsets[at : end + 1]), ids[offsets[at] : offsets[end]]))
                    size += int(offsets[end] - offsets[at])
                    at = end
                if at < batch.num_rows or size >= block_tokens:
                    yield block()
                    size = 0
        if held:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _BLOCK_COLUMNS).write.parquet(path)
    return path


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode the files at ``path``: one row per document, in file order within each block.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32
    (unsigned CRC-32 of its ids as little-endian unsigned 32-bit integers) and,
    with ``with_ids``, ids.
    """
    blocks = spark.read.schema(_BLOCK_COLUMNS).parquet(path)
    columns = "doc_id long, shard int, block int, start_in_block long, n_tokens long, ids_crc32 long"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = decode_ids(value["n_tokens"].as_py(), *(value[k].as_py() for k in ("table", "control", "data")))
                lengths = value["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                found = [
                    value["doc_ids"].values,
                    pa.array(np.full(len(ends), value["shard"].as_py(), np.int32)),
                    pa.array(np.full(len(ends), value["block"].as_py(), np.int32)),
                    pa.array(ends - lengths),
                    pa.array(lengths),
                    pa.array(sums, pa.int64()),
                ]
                names = ["doc_id", "shard", "block", "start_in_block", "n_tokens", "ids_crc32"]
                if with_ids:
                    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
                    found.append(pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int64))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(found, names)

    decoded = blocks.mapInArrow(documents, columns + (", ids array<long>" if with_ids else ""))
    # Ids before each block: the sums of earlier shards, a row per file, plus those of earlier blocks of the shard.
    sizes = blocks.select("shard", "block", "n_tokens")
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before_shard"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("shard", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("before_block"))
    before = before.join(shards, "shard")
    start = F.col("before_shard") + F.col("before_block") + F.col("start_in_block")
    joined = decoded.join(before, ["shard", "block"])
    return joined.select("doc_id", start.alias("start"), "n_tokens", "ids_crc32", *(["ids"] if with_ids else []))
