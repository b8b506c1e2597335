"""What the classifiers share: the held-out rule, the training sample, and scoring of whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidyframe.llm.words import bound_batches, small_batches

# Labelled rows that a classifier is fitted on at most.
TRAINING_ROWS = 20_000


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels no training may read."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """Text and label (0 or 1) of at most ``rows`` labelled documents that are not held out.

    The rows are those with the smallest hashes of their ids, so the sample is random
    and repeatable.  Only this bounded list of labels is broadcast; texts are not shuffled.
    """
    bound_batches(docs.sparkSession)
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def add_scores(docs: DataFrame, score: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """``docs`` with a column ``score`` computed from each whole text; a column of that name is replaced."""
    docs = docs.drop("score")
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    text = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            found = pa.array(score(batch.column(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "score"])

    return docs.mapInArrow(scored, schema)


def drop_high_scores(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], limit: float) -> DataFrame:
    """``docs`` without the rows whose whole text scores ``limit`` or more; all columns stay as they are."""
    text = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            yield batch.filter(pa.array(score(batch.column(text)) < limit))

    return docs.mapInArrow(kept, docs.schema)


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps; ``penalty`` is the matrix of a quadratic penalty."""
    weights = np.zeros(rows.shape[1])

    def loss(w: np.ndarray) -> float:
        margin = rows @ w
        return float(np.logaddexp(0, margin).sum() - labels @ margin + 0.5 * w @ penalty @ w)

    now = loss(weights)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -35, 35)))
        slope = rows.T @ (chance - labels) + penalty @ weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty
        step = np.linalg.solve(bend + 1e-9 * np.eye(len(weights)), slope)
        size = 1.0
        while size > 1e-6 and (then := loss(weights - size * step)) > now:
            size /= 2
        if size <= 1e-6 or now - then < 1e-7 * max(now, 1):
            break
        weights, now = weights - size * step, then
    return weights
