"""Turn raw documents into packed training sequences.

Toxic documents go, one document of each group of near duplicates stays, documents that
repeat a benchmark go, personal data is masked, and the rest is packed into sequences.
Every stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.llm import benchmark_leaks, jobs, near_copies, personal_data, toxicity
from tidyframe.sources.tables import read_table, write_snapshot
from tidyframe.workspace import fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier fitted on the table ``labels`` finds toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_copies.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat an item of the table ``benchmark``."""
    return benchmark_leaks.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return jobs.packed_sequences_of(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; the result lists each packed piece."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, sf_dir), fresh_path(spark, name.replace(" ", "-")))
    return docs
