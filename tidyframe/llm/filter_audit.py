"""What each quality filter removes, in every order in which the filters can run.

A document that fails several filters is removed by whichever of them runs first, so the same
filter looks strict in one order and idle in another.  The audit finds once which filters each
document fails, counts documents by that set, and plays all orders on the counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.llm.term_matrix import build_term_matrix, count_terms

FILTERS = "ABCDE"


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents for each ``part`` (language) and each set of failed filters.

    The filters fail

    * A: texts of under 100 words;
    * B: texts whose different words are under 80 % of their words;
    * C: texts with more than 10 % capital letters A to Z;
    * D: texts with one of ``# $ % & * |``;
    * E: texts that equal the text of a document with a smaller ``doc_id``, in any language.

    Columns: part, failed (letters in order), documents, good and toxic (those with a label 1).
    A NULL text counts as empty and a NULL language as ``''``; a document without a label is
    neither good nor toxic.  Of several rows with the same id and text one counts as the first and the
    others as copies; a NULL id comes last.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marks = {
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    marked = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.concat(*(F.when(failed, letter).otherwise("") for letter, failed in marks.items())).alias("marks"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    counted = count_terms(build_term_matrix(marked, ["doc_id", "part", "marks", "digest"]))
    few = F.when(F.col("n_words") < 100, "A").otherwise("")
    poor = F.when(100 * F.col("n_distinct") < 80 * F.col("n_words"), "B").otherwise("")
    flagged = counted.select("doc_id", "part", "digest", F.concat(few, poor, "marks").alias("failed"))
    is_one = {name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)) for name in ("quality", "toxic")}
    labelled = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        is_one["quality"].alias("good"), is_one["toxic"].alias("toxic")
    )
    flagged = flagged.join(labelled, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Copies become one row per text, language and label; the smallest id of a text is in one of them.
    same = ["digest", "part", "failed", "good", "toxic"]
    copies = flagged.groupBy(*same).agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"))
    order = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    firsts = (F.row_number().over(order) == 1).cast("long")
    copies = copies.withColumn("firsts", firsts)
    either = F.array(
        F.struct(F.col("failed"), F.col("firsts").alias("documents")),
        F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("documents") - F.col("firsts")).alias("documents")),
    )
    split = copies.select("part", "good", "toxic", F.explode(either).alias("e")).select("part", "good", "toxic", "e.*")
    number = F.col("documents")
    return (
        split.where(number > 0)
        .groupBy("part", "failed")
        .agg(
            F.sum(number).alias("documents"),
            F.sum(F.when(F.col("good"), number).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), number).otherwise(0)).alias("toxic"),
        )
    )


def play_orders(counts: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """Apply the filters in every order to documents counted by the ``failed_filters``.

    One row per part, ``filter_order`` and ``step`` (from 1; its filter is that letter of the
    order).  Documents: ``kept`` after the step; ``removed`` by it; ``redundant``, failing its
    filter but removed before; ``unique_fails``, failing no other filter; ``good_lost`` and
    ``toxic_lost``, removed by it with such a label; ``shapley``, removed by its filter over all
    orders together.  ``counts`` holds at most a row per part and set of filters.
    """
    orders = ["".join(order) for order in permutations(filters)]
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step")
    played = counts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders)))).select("*", steps)
    own = F.expr("substring(filter_order, step, 1)")
    # What a document fails is left without the letters of earlier steps if none of them removed it.
    reached = F.expr("translate(failed, substring(filter_order, 1, step - 1), '')") == F.col("failed")
    fails = F.contains("failed", own)

    def total(condition, number: str = "documents"):
        return F.sum(F.when(condition, F.col(number)).otherwise(0))

    result = played.groupBy("part", "filter_order", "step").agg(
        total(reached & ~fails).alias("kept"),
        total(reached & fails).alias("removed"),
        total(~reached & fails).alias("redundant"),
        total(F.col("failed") == own).alias("unique_fails"),
        total(reached & fails, "good").alias("good_lost"),
        total(reached & fails, "toxic").alias("toxic_lost"),
    )
    everywhere = Window.partitionBy("part", F.expr("substring(filter_order, step, 1)"))
    return result.withColumn("shapley", F.sum("removed").over(everywhere))
