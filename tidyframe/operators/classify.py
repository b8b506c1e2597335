"""A categorical naive Bayes classifier written as Spark aggregates and joins.

Training counts (feature, value, class) triples.  A NULL feature value is
its own category, so every row has every feature.  With add-one smoothing
the log score of class c for a row is

    base(c) + sum_f log(n_{f,v_f,c} + 1)
    base(c) = log(n_c / N) - sum_f log(n_c + V_f)

where n_c counts class c among N labelled rows, V_f counts the distinct
values of feature f and n_{f,v,c} counts rows of class c whose feature f is
v (a term is 0 when that value was never seen with c).  ``base`` depends only
on the class, so a row meets only the classes its own values were seen with;
the best of all other classes is the one with the best ``base``.  No row is
ever paired with every class.  Scores compare as (rounded score, label), so
ties resolve the same way everywhere.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyframe.workspace import shared_root

# Stand-in for a NULL feature value, so missing is a category of its own.
MISSING = "\u0000"
# Decimal places kept in scores, so summation order cannot break a tie.
SCORE_PLACES = 9


@dataclass
class NaiveBayesModel:
    """Counts learned from labelled rows.

    ``counts`` has feature, value, label and n; ``classes`` has label and
    base; ``fallback`` is the (base, label) of the class with the best base.
    """

    counts: DataFrame
    classes: DataFrame
    features: list[str]
    fallback: tuple[float, str] | None


def _feature_pairs(features: Sequence[str], prefix: str = "") -> Column:
    """Array of (feature, value) structs, one per feature; NULL becomes ``MISSING``."""
    return F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.coalesce(F.col(prefix + f).cast("string"), F.lit(MISSING)).alias("value"),
            )
            for f in features
        ]
    )


def fit(rows: DataFrame, label: str, features: Sequence[str]) -> NaiveBayesModel:
    """Learn counts from the rows whose ``label`` is not NULL."""
    features = list(features)
    if not features:
        raise ValueError("at least one feature is needed")
    labelled = rows.where(F.col(label).isNotNull())
    shared_root(rows.sparkSession)
    # Counts are reused by several small actions below and by scoring, so they
    # are written to the shared checkpoint folder once.
    counts = (
        labelled.select(F.col(label).cast("string").alias("label"), F.explode(_feature_pairs(features)).alias("p"))
        .groupBy("p.feature", "p.value", "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    # One number per feature and the labelled row count: a handful of scalars.
    vocab = {
        r["feature"]: r["vocab"]
        for r in counts.groupBy("feature").agg(F.countDistinct("value").alias("vocab")).collect()
    }
    class_counts = (
        counts.where(F.col("feature") == F.lit(features[0]))
        .groupBy("label")
        .agg(F.sum("n").alias("n_c"))
    )
    total = class_counts.agg(F.sum("n_c")).first()[0] or 0
    base = F.log(F.col("n_c")) - F.lit(math.log(total) if total else 0.0)
    for f in features:
        base = base - F.log(F.col("n_c") + F.lit(vocab.get(f, 0)))
    classes = class_counts.select("label", F.round(base, SCORE_PLACES).alias("base")).checkpoint()
    best = classes.agg(F.max(F.struct("base", "label")).alias("b")).first()["b"]
    fallback = (best["base"], best["label"]) if best is not None else None
    return NaiveBayesModel(counts=counts, classes=classes, features=features, fallback=fallback)


def predict(model: NaiveBayesModel, rows: DataFrame, output: str = "prediction") -> DataFrame:
    """Add ``output``, the most likely label of each row; every input row is kept.

    Each distinct combination of feature values is scored once and joined back to its
    rows.  Without any labelled training row the prediction is NULL.
    """
    features = list(model.features)
    distinct = rows.select(F.struct(*features).alias("_tf_row")).distinct()
    pairs = distinct.select("_tf_row", F.explode(_feature_pairs(features, "_tf_row.")).alias("p"))
    pairs = pairs.select("_tf_row", "p.feature", "p.value")
    seen = pairs.join(model.counts, ["feature", "value"], "left")
    per_class = seen.groupBy("_tf_row", "label").agg(F.sum(F.log(F.col("n") + 1)).alias("m"))
    scored = per_class.join(model.classes, "label", "left").withColumn(
        "score", F.round(F.col("base") + F.col("m"), SCORE_PLACES)
    )
    best = scored.groupBy("_tf_row").agg(
        F.max(F.when(F.col("label").isNotNull(), F.struct("score", "label"))).alias("best")
    )
    if model.fallback is not None:
        fallback = F.struct(F.lit(model.fallback[0]).alias("score"), F.lit(model.fallback[1]).alias("label"))
        choice = F.greatest(F.col("best"), fallback)
    else:
        choice = F.col("best")
    answers = best.select(*[F.col(f"_tf_row.{f}").alias(f"_tf_{f}") for f in features], choice["label"].alias("_tf_label"))
    same = reduce(and_, [F.col(f).eqNullSafe(F.col(f"_tf_{f}")) for f in features])
    return rows.join(answers, same, "left").select(*rows.columns, F.col("_tf_label").alias(output))


def holdout_accuracy(
    rows: DataFrame, label: str, features: Sequence[str], test_share: float = 0.2, seed: int = 7
) -> DataFrame:
    """Fit on a hash-chosen share of the labelled rows and score the rest.

    The hash covers all columns, so pass whole reports.  Returns one row: test_rows, correct, accuracy and baseline, the accuracy
    of always answering the most frequent training label.
    """
    labelled = rows.where(F.col(label).isNotNull())
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]), F.lit(1000))
    marked = labelled.withColumn("_tf_test", bucket < F.lit(int(test_share * 1000)))
    train = marked.where(~F.col("_tf_test")).drop("_tf_test")
    test = marked.where(F.col("_tf_test")).drop("_tf_test")
    model = fit(train, label, features)
    majority = (
        train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).agg(F.max(F.struct("n", label)).alias("m")).first()
    )
    top = majority["m"][label] if majority and majority["m"] is not None else None
    cases = test.groupBy(F.col(label).alias("_tf_truth"), *features).agg(F.count(F.lit(1)).alias("_tf_rows"))
    scored = predict(model, cases, "_tf_guess")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_tf_rows"))), F.lit(0))

    total = F.coalesce(F.sum("_tf_rows"), F.lit(0))
    correct = rows_where(F.col("_tf_guess") == F.col("_tf_truth"))
    return scored.agg(
        total.alias("test_rows"),
        correct.alias("correct"),
        F.try_divide(correct, total).alias("accuracy"),
        F.try_divide(rows_where(F.col("_tf_truth") == F.lit(top)), total).alias("baseline"),
    )
