"""Near-duplicate embeddings: every two vectors compared, most of them on a few dimensions only.

The principal axes of all vectors are turned into coordinates, the widest first.  Tasks
compare two parts of the table at a time.  They add up the products of the leading
coordinates; what the rest can still add is at most the product of the two suffix norms,
so a pair is dropped as soon as its cosine cannot reach the threshold any more.  What
survives is decided by the whole cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.blocks import NO_ID
from tidyframe.llm.components import components, local_components
from tidyframe.sources.tables import write_snapshot
from tidyframe.workspace import fresh_path

COSINE = 0.9
_PART_VECTORS = 8192
_ROWS_AT_ONCE = 512
_ROUNDING = 1e-4


def _numbered(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """Write row, id, usable and vector (its numbers as 64-bit floats) of every row."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = [None if v is None or None in v else np.array(v, float) for v in batch.column(1).to_pylist()]
            usable = [v is not None and bool(np.isfinite(v).all() and v.any()) for v in rows]
            packed = [v.tobytes() if ok else None for v, ok in zip(rows, usable)]
            place = pa.array(np.arange(at, at + len(rows)))
            yield pa.RecordBatch.from_arrays(
                [place, batch.column(0), pa.array(usable, pa.bool_()), pa.array(packed, pa.binary())],
                ["row", "id", "usable", "vector"],
            )
            at += len(rows)

    rows = vectors.select(F.col(id_column).cast("long"), F.col(column).cast("array<double>"))
    numbered = rows.mapInArrow(number, "row long, id long, usable boolean, vector binary")
    return write_snapshot(numbered, fresh_path(vectors.sparkSession, "numbered-vectors"))


def _matrix(vectors: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Unit vectors as rows; shorter ones are filled up with zeros."""
    found = np.zeros((len(vectors), size))
    for row, raw in zip(found, vectors.to_pylist()):
        row[: len(raw) // 8] = np.frombuffer(raw)
    found /= np.abs(found).max(axis=1, keepdims=True)  # keeps the squares of very large and small numbers finite
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def principal_axes(usable: DataFrame, size: int) -> np.ndarray:
    """The principal axes of all unit vectors as columns, the widest first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _matrix(batch.column(0), size)
            total += rows.T @ rows
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    sums = usable.select("vector").mapInArrow(products, "i long, j long, value double").groupBy("i", "j").sum("value")
    total = np.zeros((size, size))
    for i, j, value in sums.collect():
        total[i, j] = total[j, i] = value
    return np.linalg.eigh(total)[1][:, ::-1]


def similar_pairs(
    left: np.ndarray, right: np.ndarray, axes: np.ndarray, cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``left`` and of ``right`` (unit vectors) whose cosine is at least ``cosine``, some rows at a time."""
    size = len(axes)
    cuts = sorted({max(size // 4, 1), max(size // 2, 1), size})
    a, b = (left @ axes).astype(np.float32), (right @ axes).astype(np.float32)
    rest_a, rest_b = (
        [np.sqrt(np.maximum((m[:, cut:].astype(float) ** 2).sum(axis=1), 0)).astype(np.float32) for cut in cuts]
        for m in (a, b)
    )
    limit = np.float32(cosine - _ROUNDING)
    for start in range(0, len(a), _ROWS_AT_ONCE):
        rows = slice(start, start + _ROWS_AT_ONCE)
        # The suffix norms stand as one more coordinate, so one product gives sum and bound together.
        head_a = np.column_stack([a[rows, : cuts[0]], rest_a[0][rows]])
        bound = head_a @ np.column_stack([b[:, : cuts[0]], rest_b[0]]).T
        i, j = np.nonzero(bound >= limit)
        total = bound[i, j] - rest_a[0][rows][i] * rest_b[0][j]
        i += start
        for k in range(1, len(cuts)):
            part = slice(cuts[k - 1], cuts[k])
            total = total + np.einsum("ij,ij->i", a[i, part], b[j, part])
            alive = total + rest_a[k][i] * rest_b[k][j] >= limit
            i, j, total = i[alive], j[alive], total[alive]
        exact = np.einsum("ij,ij->i", left[i], right[j]) >= cosine
        yield i[exact], j[exact]


def near_vectors(
    vectors: DataFrame, cosine: float = COSINE, id_column: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """Links and component of every vector: vec_id, n_links, component_id, kept.

    Two vectors are linked if their cosine is at least ``cosine``.  ``n_links`` counts the
    other vectors linked with one, ``component_id`` is the smallest id that it reaches over
    links, itself included, and ``kept`` is true where that is its own id.  Vectors that are
    NULL, zero, or hold NULL or non-finite numbers have no links.  A shorter vector compares
    as if zeros followed.  Rows with equal ids count one by one; a NULL id counts as larger
    than all others, and such a row is kept if no id is within reach.
    """
    spark = vectors.sparkSession
    rows = _numbered(vectors, id_column, column)
    usable = rows.where("usable").select("row", "vector")
    number, longest = usable.agg(F.count("*"), F.max(F.length("vector"))).first()
    parts, size = -(-number // _PART_VECTORS), (longest or 8) // 8
    axes = principal_axes(usable, size)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        matrix, part, names = _matrix(table["vector"], size), table["part"].to_numpy(), table["row"].to_numpy()
        low, high = (np.flatnonzero(part == k.as_py()) for k in key)
        links = np.zeros(len(names), np.int64)
        label = np.arange(len(names))
        for i, j in similar_pairs(matrix[low], matrix[high], axes, cosine):
            i, j = low[i], high[j]
            other = i != j
            i, j = i[other], j[other]
            links += np.bincount(i, minlength=len(names))
            if key[0] != key[1]:
                links += np.bincount(j, minlength=len(names))
            star = np.arange(len(names))
            label = local_components(len(names), np.concatenate([star, i]), np.concatenate([label, j]))
        some = links > 0
        return pa.table({"row": names[some], "links": links[some], "other": names[label[some]]})

    part = F.pmod(F.xxhash64("row"), F.lit(max(parts, 1)))
    met = usable.withColumn("part", part).withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(max(parts - 1, 0)))))
    met = met.select("row", "vector", "part", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
    links = met.groupBy("low", "high").applyInArrow(compare, "row long, links long, other long")
    links = write_snapshot(links, fresh_path(spark, "vector-links"))
    reach = components(links.select(F.col("row").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("row").agg(F.sum("links").alias("n_links"))
    ids = rows.select("row", "id").join(reach, F.col("row") == F.col("node"), "left").join(counts, "row", "left")
    ids = ids.select("id", F.coalesce("component", "row").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    ids = write_snapshot(ids, fresh_path(spark, "vector-components"))
    first = F.nullif(F.min(F.coalesce("id", F.lit(NO_ID))), F.lit(NO_ID)).alias("component_id")
    first = write_snapshot(ids.groupBy("component").agg(first), fresh_path(spark, "component-ids"))
    found = ids.join(first, "component")
    return found.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
