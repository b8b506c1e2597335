"""Packing documents into training sequences of a fixed number of tokens.

The plan needs only the histogram of piece lengths, which has as many entries as a
sequence has tokens whatever the size of the corpus.  Patterns of two or three
lengths that fill a sequence are enumerated over length bins, non-negative least
squares fits how often each pattern should repeat, and the rounded repeats take
pieces whose exact lengths add up to a full sequence.  What is left over is packed
best fit first, longest pieces before shorter ones.  Spark then numbers the pieces
of each length and looks up their places in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from tidyframe.llm.tokens import append_end, encoder
from tidyframe.llm.words import bound_batches
from tidyframe.workspace import fresh_path

SEQUENCE_TOKENS = 2048
_BINS = 256
_PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids binary, part int, rank_in_part long"


def nonnegative_least_squares(patterns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Repeats ``x >= 0`` of the patterns (rows of bin numbers, -1 for none) that fit ``target`` best.

    The active-set method: patterns join one at a time where they reduce the
    residual most, so at most as many repeats as bins are above zero.
    """
    bins = len(target)
    scale = max(float(target.sum()), 1.0)
    goal = target / scale
    chosen: list[int] = []
    x = np.zeros(0)
    taken = np.zeros(len(patterns), bool)

    def columns(index: list[int]) -> np.ndarray:
        matrix = np.zeros((bins + 1, len(index)))
        for place in patterns[index].T:
            np.add.at(matrix, (place, np.arange(len(index))), 1)
        return matrix[:bins]

    for _ in range(3 * bins):
        residual = np.append(goal - columns(chosen) @ x if chosen else goal, 0.0)
        gain = residual[patterns].sum(axis=1)
        gain[taken] = 0
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9:
            break
        chosen.append(best)
        taken[best] = True
        x = np.append(x, 0.0)
        while True:
            matrix = columns(chosen)
            # The small ridge keeps the system solvable when patterns depend on each other.
            wanted = np.linalg.solve(matrix.T @ matrix + 1e-10 * np.eye(len(chosen)), matrix.T @ goal)
            if (wanted > 0).all():
                x = wanted
                break
            falling = wanted <= 0
            step = np.min(x[falling] / np.maximum(x[falling] - wanted[falling], 1e-300))
            x = x + step * (wanted - x)
            keep = (x > 1e-12) & ~(falling & (x <= 1e-12))
            for gone in np.flatnonzero(~keep):
                taken[chosen[gone]] = gone == len(chosen) - 1
            chosen = [c for c, k in zip(chosen, keep) if k]
            x = x[keep]
            if not chosen:
                break
    repeats = np.zeros(len(patterns))
    repeats[chosen] = x * scale
    return repeats


def _patterns(bins: int) -> np.ndarray:
    """Two or three bins, in order, whose lengths can add up to exactly one sequence."""
    found = [(a, bins + 1 - a, 0) for a in range(1, bins // 2 + 1)]
    found += [(a, b, bins + 1 - a - b) for a in range(1, bins) for b in range(a, (bins + 1 - a) // 2 + 1)]
    return np.array(found) - 1


class _Plan:
    """Runs of equal sequences: how many there are, and which lengths each holds how often."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64).copy()
        self.runs: list[tuple[int, list[tuple[int, int]]]] = []

    def add_patterns(self, size: int) -> None:
        width = -(-size // _BINS)
        bins = size // width
        if size % width or bins < 4:
            return
        lengths = np.arange(size)
        binned = np.bincount((lengths + width - 1) // width, self.left[:size], bins + 1)[1:]
        patterns = _patterns(bins)
        repeats = np.floor(nonnegative_least_squares(patterns, binned) + 0.5).astype(np.int64)
        for row in np.flatnonzero(repeats):
            wanted = int(repeats[row])
            low = [int(b) * width + 1 for b in patterns[row] if b >= 0]
            for first in range(low[0], low[0] + width):
                for second in range(low[1], low[1] + width) if len(low) == 3 else (0,):
                    third = size - first - second
                    if wanted == 0 or not low[-1] <= third < low[-1] + width:
                        continue
                    held = {k: [first, second, third].count(k) for k in (first, second, third) if k}
                    take = min(wanted, *(int(self.left[k]) // m for k, m in held.items()))
                    if take > 0:
                        self.runs.append((take, list(held.items())))
                        wanted -= take
                        for k, m in held.items():
                            self.left[k] -= take * m

    def add_best_fit(self, size: int) -> None:
        """Pack what is left: every piece into the fullest sequence that has room, longest first."""
        room: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
        rooms = 0  # bit k is set while sequences with room for exactly k tokens are open
        for length in range(size, 0, -1):
            count = int(self.left[length])
            while count:
                above = rooms >> length
                if above:
                    free = length + (above & -above).bit_length() - 1
                    number, items = room[free].pop()
                    if not room[free]:
                        rooms ^= 1 << free
                else:
                    free, number, items = size, max(count // (size // length), 1), []
                each = min(free // length, max(count // number, 1))
                used = min(number, count // each)
                if used < number and items:
                    room.setdefault(free, []).append((number - used, items))
                    rooms |= 1 << free
                rest = free - each * length
                room.setdefault(rest, []).append((used, [*items, (length, each)]))
                rooms |= 1 << rest
                count -= used * each
            self.left[length] = 0
        self.runs += [run for runs in room.values() for run in runs]


def plan_sequences(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Places for ``counts[k]`` pieces of ``k`` tokens, for every ``k`` up to ``size``.

    A row covers the pieces of one ``length`` numbered from ``first_rank`` on.  They
    go ``each`` to a sequence, from ``first_sequence`` on, starting at ``offset`` there.
    """
    plan = _Plan(counts)
    plan.add_patterns(size)
    plan.add_best_fit(size)
    next_rank = np.zeros(size + 1, np.int64)
    rows, sequence = [], 0
    for number, items in plan.runs:
        offset = 0
        for length, each in items:
            rows.append((length, int(next_rank[length]), each, sequence, offset))
            next_rank[length] += number * each
            offset += length * each
        sequence += number
    names = ["length", "first_rank", "each", "first_sequence", "offset"]
    return pd.DataFrame(rows, columns=names, dtype="int64").sort_values(["length", "first_rank"], ignore_index=True)


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode every whole text, add ``end_id``, and cut what is longer than ``size`` into pieces.

    Writes the pieces once and returns them: doc_id, piece (from 0), start (the
    document's ids before it), length, ids (little-endian unsigned 32-bit), and
    ``part`` and ``rank_in_part``, which number the pieces of a length within each
    written part.  A NULL text counts as empty: one piece with only ``end_id``.  Rows
    with equal or NULL ids are all kept; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    path = fresh_path(docs.sparkSession, "token-pieces")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            offsets, ids = append_end(*encoder(vocabulary).encode(batch.column(1)), end_id)
            totals = np.diff(offsets)
            numbers = -(-totals // size)
            doc = np.repeat(np.arange(len(totals)), numbers)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(numbers) - numbers, numbers)
            lengths = np.minimum(totals[doc] - piece * size, size)
            ends = np.cumsum(lengths)
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            rank = np.empty(len(doc), np.int64)
            rank[order] = np.arange(len(doc)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=size + 1)
            places = np.concatenate([[0], 4 * ends]).astype(np.int32)
            raw = pa.BinaryArray.from_buffers(
                pa.binary(), len(doc), [None, pa.py_buffer(places), pa.py_buffer(ids.astype("<u4"))]
            )
            found = [batch.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(piece * size)]
            found += [pa.array(lengths), raw, pa.array(np.full(len(doc), part, np.int32)), pa.array(rank)]
            yield pa.RecordBatch.from_arrays(found, _PIECE_COLUMNS.replace(",", "").split()[::2])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.mapInArrow(pieces, _PIECE_COLUMNS).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(_PIECE_COLUMNS).parquet(path)


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every row of ``pieces`` its ``sequence_id`` and ``offset``; other columns stay.

    Needs the columns length, part and rank_in_part of ``cut_documents``.  Only the
    histogram of lengths, at most ``size`` rows, reaches the driver.
    """
    in_parts = pieces.groupBy("length", "part").count()
    counts = np.zeros(size + 1, np.int64)
    for row in in_parts.groupBy("length").agg(F.sum("count").alias("count")).collect():
        counts[row["length"]] = row["count"]
    plan = plan_sequences(counts, size)
    # A length and a rank make one sorted key.
    keys = (plan["length"].to_numpy() << 48) + plan["first_rank"].to_numpy()
    each, first, offset = (plan[name].to_numpy() for name in ("each", "first_sequence", "offset"))

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy() << 48) + rank.to_numpy()
        row = np.searchsorted(keys, key, side="right") - 1
        sequence, turn = np.divmod(key - keys[row], each[row])
        return pd.DataFrame({"sequence_id": first[row] + sequence, "offset": offset[row] + turn * length.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = in_parts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before_part"))
    placed = pieces.join(before, ["length", "part"])
    placed = placed.withColumn("place", place("length", F.col("before_part") + F.col("rank_in_part")))
    kept = [F.col(c) for c in pieces.columns if c not in ("part", "rank_in_part")]
    return placed.select(*kept, "place.sequence_id", "place.offset")
