"""Numbering and removing copies, including one value that holds most rows."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidyframe.operators import dedup


def _numbering_is_exact(rows, numbered):
    counts = Counter(rows)
    got = Counter()
    for r in numbered:
        got[tuple(r[:-1])] += 0
    by_value = {}
    for r in numbered:
        by_value.setdefault(tuple(r[:-1]), []).append(r[-1])
    return all(sorted(by_value.get(v, [])) == list(range(1, n + 1)) for v, n in counts.items()) and sum(
        len(x) for x in by_value.values()
    ) == len(rows)


def test_hot_value_spread_over_partitions(spark):
    hot = [("Hot", None)] * 3000
    cold = [(f"c{i % 7}", i % 3 if i % 5 else None) for i in range(1000)]
    rows = hot + cold
    df = spark.createDataFrame(rows, "a string, b int").repartition(16)
    numbered = dedup.number_copies(df, ["a", "b"]).collect()
    assert _numbering_is_exact(rows, [tuple(r) for r in numbered])
    surplus = dedup.find_duplicates(df, ["a", "b"]).collect()
    assert len(surplus) == len(rows) - len(set(rows))
    assert min(r["row_num"] for r in surplus) == 2


def test_hot_value_numbering_runs_in_many_tasks(spark):
    df = spark.createDataFrame([("Hot",)] * 4000, "a string").repartition(8)
    numbered = dedup.number_copies(df, ["a"])
    per_task = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_task) < 4000


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "", None]), st.sampled_from([1, 2, None])), max_size=40))
def test_numbering_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "a string, b int")
    numbered = [tuple(r) for r in dedup.number_copies(df, ["a", "b"]).collect()]
    assert _numbering_is_exact(rows, numbered)
    kept = dedup.deduplicate(df).collect()
    assert len(kept) == len(set(rows))


def test_null_safe_delete_equals_deduplicate(spark):
    rows = [("a", None), ("a", None), ("a", None), ("", 1), (None, None), (None, None), ("b", 2)]
    df = spark.createDataFrame(rows, "a string, b int")
    numbered = dedup.number_copies(df, ["a", "b"])
    victims = numbered.where("row_num > 1")
    remaining = dedup.delete_matching(numbered, victims, ["a", "b", "row_num"]).drop("row_num")
    assert Counter(tuple(r) for r in remaining.collect()) == Counter(set(rows))
    plain = dedup.delete_matching(numbered, victims, ["a", "b", "row_num"], null_safe=False).drop("row_num")
    assert plain.count() > remaining.count()


def test_empty_input(spark):
    df = spark.createDataFrame([], "a string, b int")
    assert dedup.number_copies(df, ["a", "b"]).count() == 0
    assert dedup.find_duplicates(df, ["a", "b"]).count() == 0
