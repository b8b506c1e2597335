"""A quality ranking learned from preferences between pairs of documents.

The Bradley-Terry model gives every document a strength that is linear in the
features of its text; the chance that one document is preferred to another is
the logistic function of the difference of their strengths.  Fitting is therefore
a logistic regression on feature differences.  Documents pass when their strength
reaches a quantile of the strengths seen in training, which reads every label that is not held out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tidyframe.llm.labelled import add_scores, held_out
from tidyframe.llm.words import bound_batches, small_batches, split_words, text_bytes
from tidyframe.sources.tables import write_snapshot
from tidyframe.workspace import fresh_path

PASSING_SCORE = 0.3
PREFERENCE_PAIRS = 50_000
# Labelled documents that are paired with each other, about.
GROUP_ROWS = 20_000
GROUPS_PER_FILE = 4
_CLASSES = (
    np.isin(np.arange(256), np.frombuffer(b"*&%#$@^~=<>{}[]|\\_+", np.uint8)),
    np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8)),
    np.isin(np.arange(256), np.frombuffer(b".,;:", np.uint8)),
    (np.arange(256) >= 65) & (np.arange(256) <= 90),
    (np.arange(256) >= 48) & (np.arange(256) <= 57),
)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of words and bytes, whatever the language.

    Shares of repeated words, of words equal to the one before, and of words of one
    byte; bytes that are symbols, marks, punctuation, capitals and digits, each per
    word; the word length and the logarithm of the number of words.
    """
    words = split_words(texts)
    counts = words.counts
    some = np.maximum(counts, 1)
    owner = words.text_of

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(owner, flags, len(counts)) / some

    same_text = owner[1:] == owner[:-1]
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & same_text
    order = np.lexsort((words.hashes, owner))
    seen = np.zeros(len(owner), bool)
    seen[order[1:]] = (words.hashes[order[1:]] == words.hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    sizes = words.ends - words.starts
    shares = [share(again), share(seen), share(sizes == 1)]
    offsets, data = text_bytes(texts)
    for members in _CLASSES:
        sums = np.concatenate([[0], np.cumsum(members[data], dtype=np.int64)])
        shares.append(np.diff(sums[offsets]) / some)
    shares += [share(sizes) / 10]
    plain = np.stack(shares, axis=1)
    # Square roots and steps let a linear model react to a small share of junk.
    return np.column_stack([plain, np.sqrt(plain), plain > 0.3, np.log1p(counts) / 10, counts == 0])


@dataclass
class QualityModel:
    """Feature means, spreads and weights, and the strength that just passes."""

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    passing_strength: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.means) / self.spreads) @ self.weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score from 0 to 1 of each text; ``PASSING_SCORE`` at the passing strength, higher above."""
        margin = self.strength(text_features(texts)) - self.passing_strength
        margin += np.log(PASSING_SCORE / (1 - PASSING_SCORE))
        return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    group_rows: int = GROUP_ROWS,
    pairs: int = PREFERENCE_PAIRS,
) -> QualityModel:
    """Fit on preference pairs of a good and a poor document, in which every labelled document takes part.

    Only held-out documents are left out.  Documents are dealt at random to groups of about
    ``group_rows`` and paired there, in ``pairs`` pairs at least over all groups; tasks add up the
    groups, and the driver gets sums only.  The passing quantile is the share of poor documents
    among all.  Without both kinds of labels no pair exists, and every text gets the passing score.
    """
    width = text_features(pa.array([""])).shape[1]
    groups = _paired_groups(docs, labels, label, group_rows, pairs, width)
    rows, good, many = groups.agg(F.sum("n_rows"), F.sum("n_good"), F.sum("n_pairs")).first()
    if not good or good == rows:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    sums = _add_up(groups, "features", width, lambda x: np.concatenate([x.sum(axis=0), (x * x).sum(axis=0)]))
    means, squares = sums[:width] / rows, sums[width:] / rows
    spreads = np.sqrt(np.maximum(squares - means**2, 0)) + 1e-3
    penalty = 1e-3 * many

    def loss_at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The loss over all pairs, its slope and its curvature."""

        def part(differences: np.ndarray) -> np.ndarray:
            scaled = differences / spreads
            margin = scaled @ weights
            chance = 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
            bend = (scaled * (chance * (1 - chance))[:, None]).T @ scaled
            return np.concatenate([[np.logaddexp(0, -margin).sum()], scaled.T @ (chance - 1), bend.reshape(-1)])

        found = _add_up(groups, "differences", width, part)
        bend = found[width + 1 :].reshape(width, width) + penalty * np.eye(width)
        return found[0] + penalty / 2 * weights @ weights, found[1 : width + 1] + penalty * weights, bend

    weights = _minimize(loss_at, width)
    passing = _passing_strength(groups, weights / spreads, means, 1 - good / rows, rows)
    return QualityModel(means, spreads, weights, passing)


def _paired_groups(
    docs: DataFrame, labels: DataFrame, label: str, group_rows: int, pairs: int, width: int
) -> DataFrame:
    """A row for each group of labelled documents: number, n_rows, n_good, n_pairs, features and differences.

    The last two are matrices of ``width`` columns: the features of its documents, and those of a
    good one minus those of a poor one for each pair.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.select("doc_id", (F.col(label) == 1).alias("good"))
    count = max(-(-usable.count() // group_rows), 1)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            found = [row.tobytes() for row in text_features(batch.column(1)).astype(float)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "features"])

    def paired(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        features = np.frombuffer(b"".join(table["features"].to_pylist())).reshape(-1, width)
        is_good = table["good"].to_numpy()
        # Sorted first, so that the pairs do not depend on the order in which rows arrive.
        order = np.lexsort([is_good, *features.T])
        features, is_good = features[order], is_good[order]
        good, poor = np.flatnonzero(is_good), np.flatnonzero(~is_good)
        many = max(-(-pairs // count), len(good), len(poor)) if len(good) and len(poor) else 0
        random = np.random.default_rng(5)
        first, second = (
            np.concatenate([random.permutation(kind), random.choice(kind, many - len(kind))]) if many else kind[:0]
            for kind in (good, poor)
        )
        values = [key[0].as_py(), len(features), len(good), many, features.tobytes()]
        values.append((features[random.permutation(first)] - features[second]).tobytes())
        return pa.table({name: [value] for name, value in zip(names, values)})

    columns = "number long, n_rows long, n_good long, n_pairs long, features binary, differences binary"
    names = [column.split()[0] for column in columns.split(", ")]
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    schema = StructType([texts.schema["doc_id"], StructField("features", BinaryType())])
    known = texts.mapInArrow(described, schema).join(usable, "doc_id")
    number = F.pmod(F.xxhash64("doc_id"), F.lit(count)).alias("number")
    groups = known.select(number, "features", "good").groupBy("number").applyInArrow(paired, columns)
    return write_snapshot(groups, fresh_path(spark, "preference-pairs"), rows_per_file=GROUPS_PER_FILE)


def _add_up(groups: DataFrame, column: str, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over the matrices in ``column``, in the order of the groups, so that it repeats exactly."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [part(np.frombuffer(raw.as_buffer()).reshape(-1, width)).tolist() for raw in batch.column(1)]
            lists = pa.array(found, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["number", "sums"])

    found = groups.select("number", column).mapInArrow(parts, "number long, sums array<double>").toArrow()
    return np.array(found.sort_by("number")["sums"].to_pylist()).sum(axis=0)


def _minimize(loss_at: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], width: int) -> np.ndarray:
    """The weights of the smallest loss, by Newton steps."""
    weights = np.zeros(width)
    now, slope, bend = loss_at(weights)
    for _ in range(50):
        step, size = np.linalg.solve(bend + 1e-9 * np.eye(width), slope), 1.0
        found = loss_at(weights - step)
        while found[0] > now and size > 1e-6:
            size /= 2
            found = loss_at(weights - size * step)
        if found[0] > now or now - found[0] < 1e-7 * max(now, 1):
            break
        weights = weights - size * step
        now, slope, bend = found
    return weights


def _passing_strength(groups: DataFrame, weights: np.ndarray, means: np.ndarray, share: float, rows: int) -> float:
    """The strength that ``share`` of all documents in ``groups`` stay below, between the two nearest ones."""

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column(0):
                found = (np.frombuffer(raw.as_buffer()).reshape(-1, len(means)) - means) @ weights
                yield pa.RecordBatch.from_arrays([pa.array(found)], ["strength"])

    place = share * (rows - 1)
    ranked = groups.select("features").mapInArrow(strengths, "strength double").orderBy("strength").rdd.zipWithIndex()
    near = ranked.filter(lambda found: place - 1 < found[1] < place + 1).map(lambda found: (found[1], found[0][0]))
    ranks, values = zip(*sorted(near.collect()))
    return float(np.interp(place, ranks, values))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the column ``score`` from 0 to 1 for the whole text; NULL counts as empty.

    Every row and column stays; documents with equal texts get equal scores.
    """
    return add_scores(docs, model.score)
