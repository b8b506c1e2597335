"""Grouped totals, top-k lists, per-group rankings and running totals.

Sums of integer measures are returned as bigint.  Top-k lists plan as a
``TakeOrderedAndProject`` (each task keeps its own k best, no full sort), and
rank filters plan with a partial ``WindowGroupLimit`` before the shuffle, so
only candidate rows of each task cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def column_max(df: DataFrame, col: str, alias: str) -> DataFrame:
    """One row with the largest value of ``col`` (NULL for an empty input)."""
    return df.agg(F.max(col).alias(alias))


def column_range(df: DataFrame, col: str, max_alias: str, min_alias: str) -> DataFrame:
    """One row with the largest and smallest non-NULL value of ``col``.

    Values compare by their own type: text compares by code point, so
    ``'.75'`` sorts below ``'0.5'`` and ``'1.0'`` above ``'1'``.
    """
    return df.where(F.col(col).isNotNull()).agg(F.max(col).alias(max_alias), F.min(col).alias(min_alias))


def collated(dims: Sequence, collation: str | None) -> list[Column]:
    """Grouping columns, compared under ``collation`` when one is given.

    ``None`` compares exact text.  ``'UNICODE_CI_AI'`` ignores case and
    accents, so ``Café`` and ``CAFE`` form one group; the label reported for
    such a group is one of its spellings, and the aggregate runs sort-based
    instead of hash-based.
    """
    cols = [_col(d) for d in dims]
    if collation is None:
        return cols
    out = []
    for d, c in zip(dims, cols):
        name = d if isinstance(d, str) else None
        collated_col = F.collate(c, collation)
        out.append(collated_col.alias(name) if name else collated_col)
    return out


def total_by(
    df: DataFrame, dims: Sequence, measure: str, alias: str | None = None, collation: str | None = None
) -> DataFrame:
    """Sum of ``measure`` per group of ``dims`` (names or named columns), as bigint.

    Text labels compare exactly unless a ``collation`` is named (see ``collated``).
    """
    alias = alias or measure
    return df.groupBy(*collated(dims, collation)).agg(F.sum(measure).cast("bigint").alias(alias))


def top_groups(df: DataFrame, dim, measure: str, k: int, alias: str | None = None) -> DataFrame:
    """The ``k`` groups of ``dim`` with the largest sums of ``measure``, largest first.

    Ties at the k-th place are broken by the group label, ascending.
    """
    alias = alias or measure
    totals = total_by(df, [dim], measure, alias)
    label = totals.columns[0]
    return totals.orderBy(F.col(alias).desc_nulls_last(), F.col(label).asc_nulls_first()).limit(k)


def top_rows(df: DataFrame, cols: Sequence[str], measure: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL last), projected to ``cols``."""
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in cols if c != measure]
    return df.select(*cols).orderBy(*order).limit(k)


def top_ranks(
    df: DataFrame,
    partition: Sequence[str],
    measure: str,
    n: int,
    rank_name: str = "ranking",
) -> DataFrame:
    """Dense-rank rows within each ``partition`` by ``measure`` (largest 1) and keep ranks 1 to n.

    Equal values share a rank and ranks have no gaps, so ties can give more
    than ``n`` rows per partition.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc())
    return df.withColumn(rank_name, F.dense_rank().over(w).cast("int")).where(F.col(rank_name) <= n)


def running_total(
    df: DataFrame,
    order: str,
    measure: str,
    alias: str,
    partition: Sequence[str] = (),
) -> DataFrame:
    """Cumulative sum of ``measure`` in ``order``, restarting per ``partition``.

    Expects one row per ``order`` value within a partition (grouped totals);
    the frame runs from the first row to the current one and never resets.
    Without a partition the window runs in a single task, which is only
    meant for inputs bounded by the calendar, such as one row per month.
    """
    w = Window.orderBy(order) if not partition else Window.partitionBy(*partition).orderBy(order)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(*partition, order, F.sum(measure).over(w).cast("bigint").alias(alias))


def where_number_equals(df: DataFrame, number: Column, value: float) -> DataFrame:
    """Rows whose numeric reading ``number`` equals ``value``."""
    return df.where(number == F.lit(float(value)))


def largest_first(df: DataFrame, measure: str) -> DataFrame:
    """All rows ordered by ``measure`` descending (NULL last)."""
    return df.orderBy(F.col(measure).desc_nulls_last())
