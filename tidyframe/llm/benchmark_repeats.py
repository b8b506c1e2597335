"""Documents that repeat a benchmark item word for word, with how much of it each one repeats.

A repeat is a run of words that stands in the item and in the document alike.  Every
sequence of eight words of an item is a key; one reading of the documents finds where
such keys stand, and Spark joins these places with those in the items.  Keys that follow
each other in both texts make up one run.

Tasks tell keys from other words by a bitmap of fixed size, so a benchmark of any length
takes a single pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.llm.shingles import without_marks
from tidyframe.llm.words import bound_batches, small_batches, split_words, windows
from tidyframe.sources.tables import write_snapshot
from tidyframe.workspace import fresh_path

# Shorter runs stand in ordinary text by chance.
LEAST_RUN = 8
# The bitmap has 2 ** _BITMAP_BITS bits, 8 MB, in parts of the size that Spark's bitmap functions use.
_BITMAP_BITS = 26
_PART_BITS = 8 * 4096
_PLACES = "row long, id long, n_words int, key long, place long"

# The same result for DuckDB, over the views documents and benchmark.
REPEATED_ITEMS_SQL = r"""
WITH words AS (
    SELECT 'document' AS kind, doc_id AS id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+') AS words FROM documents
    UNION ALL
    SELECT 'item', item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+') FROM benchmark
), starts AS (
    SELECT *, unnest(range(1, len(words) - 6)) AS place FROM words WHERE len(words) >= 8
), places AS (
    SELECT kind, id, len(words) AS n_words, place, array_to_string(words[place:place + 7], ' ') AS key FROM starts
), met AS (
    SELECT d.id AS doc_id, i.id AS item_id, i.n_words, i.place, d.place - i.place AS shift
    FROM places d JOIN places i ON d.key = i.key AND d.kind = 'document' AND i.kind = 'item'
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY doc_id, item_id, shift ORDER BY place) AS run FROM met
), lengths AS (
    SELECT doc_id, item_id, n_words, count(*) + 7 AS length FROM runs GROUP BY doc_id, item_id, n_words, shift, run
)
SELECT doc_id, item_id, CAST(n_words AS INT) AS item_words, CAST(max(length) AS INT) AS repeated_words
FROM lengths GROUP BY doc_id, item_id, n_words
"""


def _places(texts: DataFrame, least_run: int, known: np.ndarray | None = None) -> DataFrame:
    """Where each key stands in ``texts`` (id, text): row, id, n_words, key and place; only keys in the bitmap ``known``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            words = split_words(without_marks(batch.column("text")))
            at, keys = windows(words, least_run)
            if known is not None:
                bit = _bit_of(keys)
                some = known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
                at, keys = at[some], keys[some]
            owner = np.searchsorted(words.bounds, at, side="right") - 1
            rows = pa.array(owner)
            found = [
                batch.column("row").take(rows),
                batch.column("id").take(rows),
                pa.array(words.counts[owner].astype(np.int32)),
                pa.array(keys.view(np.int64)),
                pa.array(at - words.bounds[owner]),
            ]
            yield pa.RecordBatch.from_arrays(found, ["row", "id", "n_words", "key", "place"])

    return texts.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(find, _PLACES)


def _bit_of(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64)


def _bitmap(places: DataFrame) -> np.ndarray:
    """A bitmap of the keys in ``places``, put together by Spark."""
    # Spark numbers bits from 1 on.
    bit = F.shiftrightunsigned("key", 64 - _BITMAP_BITS) + 1
    parts = places.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros((2**_BITMAP_BITS // _PART_BITS, _PART_BITS // 8), np.uint8)
    for part, bits in parts.collect():
        found[part - 1] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def find_repeated_items(docs: DataFrame, benchmark: DataFrame, least_run: int = LEAST_RUN) -> DataFrame:
    """Each document with each benchmark item of which it repeats ``least_run`` words or more in a row.

    Columns: doc_id, item_id, item_words (words of the item) and repeated_words (the longest
    run of the item's words that the document contains).  Words are runs of letters, combining
    marks and digits, in lower case.  Texts that are NULL or shorter than ``least_run`` words
    repeat nothing and are not repeated.  Of several rows with one id, the longest run counts.
    Columns other than doc_id, item_id and text are ignored.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    items = _places(benchmark.select(F.col("item_id").cast("long").alias("id"), "text"), least_run)
    items = write_snapshot(items, fresh_path(spark, "benchmark-keys"))
    found = _places(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), least_run, _bitmap(items))
    found = found.select(F.col("row").alias("doc_row"), F.col("id").alias("doc_id"), "key", F.col("place").alias("doc_place"))
    met = found.join(items.withColumnsRenamed({"row": "item_row", "id": "item_id"}), "key")
    texts = ["doc_row", "item_row", "doc_id", "item_id", "n_words"]
    met = met.select(*texts, "place", (F.col("doc_place") - F.col("place")).alias("shift"))
    # Places that follow each other keep their distance from their number.
    number = F.row_number().over(Window.partitionBy("doc_row", "item_row", "shift").orderBy("place"))
    runs = met.withColumn("run", F.col("place") - number).groupBy(*texts, "shift", "run").count()
    longest = F.max(F.struct((F.col("count") + least_run - 1).cast("int").alias("repeated"), "n_words")).alias("longest")
    found = runs.groupBy("doc_id", "item_id").agg(longest)
    return found.select(
        "doc_id", "item_id", F.col("longest.n_words").alias("item_words"), F.col("longest.repeated").alias("repeated_words")
    )
