"""The words of a corpus as a sparse matrix: a row for each document, a column for each different word.

The matrix lies in shards of compressed sparse rows, each over a few megabytes of text:

* ``rows``: the kept columns of the shard's documents;
* ``starts``: where each document's cells begin, and where the last one's end (64-bit);
* ``columns``: the word id of each cell (64-bit), and ``counts``: how often the word stands there (32-bit).

A word's id is the same in all shards.  Tasks first code words by their place in a list of their
own; then one dictionary of all different words gives each an id, and the lists are translated.
So only different words travel between tasks, never the words of the texts, and a word that
stands everywhere is sent once per shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from tidyframe.llm.words import bound_batches, find_words, small_batches
from tidyframe.sources.tables import write_snapshot
from tidyframe.workspace import fresh_path

SHARD_BYTES = 4 << 20
# Parquet holds some rows of a file in memory at once, and a shard is a row of several megabytes.
SHARDS_PER_FILE = 4


@dataclass(frozen=True)
class TermMatrix:
    """``shards`` as described above, and ``dictionary`` with a row (word_id, word) for each word."""

    shards: DataFrame
    dictionary: DataFrame


def _word_strings(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a column in a row, and the range of each text's words."""
    starts, ends, bounds, data = find_words(texts)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    np.subtract.at(inside, ends, 1)
    letters = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)), bounds


def _local_shards(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Shards whose cells name words by their place in the shard's own list ``words``."""
    docs = docs.select(*keep, docs["text"].cast("string").alias("text"))
    kept = StructType(docs.schema.fields[:-1])
    schema = StructType(
        [
            StructField("rows", ArrayType(kept)),
            *(StructField(name, BinaryType()) for name in ("starts", "places", "counts")),
            StructField("words", ArrayType(StringType())),
        ]
    )

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, len(keep), SHARD_BYTES):
            n = batch.num_rows
            words, bounds = _word_strings(batch.column(len(keep)))
            coded = words.dictionary_encode()
            width = max(len(coded.dictionary), 1)
            cells = np.repeat(np.arange(n) * width, np.diff(bounds)) + coded.indices.to_numpy()
            cells, counts = np.unique(cells, return_counts=True)
            starts = np.searchsorted(cells, np.arange(n + 1) * width)
            rows = pa.StructArray.from_arrays(batch.columns[:-1], names=list(keep))
            binaries = (starts.astype("<i8"), (cells % width).astype("<i4"), counts.astype("<i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), rows),
                    *(pa.array([b.tobytes()], pa.binary()) for b in binaries),
                    pa.array([coded.dictionary.cast(pa.string())], pa.list_(pa.string())),
                ],
                schema.names,
            )

    return docs.mapInArrow(shards, schema)


def build_term_matrix(
    docs: DataFrame, keep: Sequence[str], first_id: Callable[[Column], Column] = F.xxhash64
) -> TermMatrix:
    """Count the words of every whole ``text``; a NULL text has none and gives an empty row.

    Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
    carriage return, compared exactly.  ``keep`` names the columns (at least one) to carry along;
    rows that repeat stay.  An empty table gives no shards and an empty dictionary.

    A word's id is its hash, ``first_id``.  Of words with the same hash all but one take an id
    from a second hash; with 64 bits, a hundred billion different words hold a few hundred such.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    local = write_snapshot(_local_shards(docs, keep), fresh_path(spark, "term-shards"), rows_per_file=SHARDS_PER_FILE)
    word = F.col("word")
    found = local.select(F.explode("words").alias("word")).select(first_id(word).alias("word_id"), "word").distinct()
    found = write_snapshot(found, fresh_path(spark, "term-dictionary"))
    shared = found.groupBy("word_id").agg(F.count("*").alias("n")).where("n > 1").select("word_id")
    shared_ids = [r[0] for r in shared.collect()]
    clashing = found.where(F.col("word_id").isin(shared_ids)).groupBy("word_id").agg(F.array_sort(F.collect_set("word")))
    second = [w for r in clashing.collect() for w in r[1][1:]] if shared_ids else []

    def word_id(w: Column) -> Column:
        own = first_id(w)
        return F.when(w.isin(second), F.xxhash64(w, F.lit(1))).otherwise(own) if second else own

    ids = F.transform("words", word_id).alias("word_ids")
    names = ["rows", "starts", "columns", "counts"]
    schema = StructType([local.schema["rows"], *(StructField(name, BinaryType()) for name in names[1:])])

    def translated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows, starts, counts, places, word_ids = (c.slice(k, 1) for c in batch.columns)
                places = np.frombuffer(places[0].as_buffer(), "<i4")
                columns = word_ids[0].values.to_numpy()[places].astype("<i8").tobytes()
                yield pa.RecordBatch.from_arrays([rows, starts, pa.array([columns], pa.binary()), counts], names)

    shards = local.select("rows", "starts", "counts", "places", ids).mapInArrow(translated, schema)
    return TermMatrix(shards, found.select(word_id(word).alias("word_id"), "word"))


def count_terms(matrix: TermMatrix) -> DataFrame:
    """A row for each document: its kept columns, ``n_words`` (the sum of its row of the matrix)
    and ``n_distinct`` (the number of its cells that are not zero)."""
    kept = matrix.shards.schema["rows"].dataType.elementType
    schema = StructType([*kept.fields, StructField("n_words", LongType()), StructField("n_distinct", LongType())])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                starts = np.frombuffer(batch.column(1)[k].as_buffer(), "<i8")
                counts = np.frombuffer(batch.column(2)[k].as_buffer(), "<i4")
                sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                found = [pa.array(np.diff(sums[starts])), pa.array(np.diff(starts))]
                yield pa.RecordBatch.from_arrays([*batch.column(0)[k].values.flatten(), *found], schema.names)

    return matrix.shards.select("rows", "starts", "counts").mapInArrow(totals, schema)
