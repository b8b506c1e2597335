"""A toxicity classifier that does not react to the mere mention of a group.

Features are the words and word beginnings of a text.  A logistic regression learns
from labelled texts; every such text that names a group is also read with the group
swapped for another, and the squared change of the score is penalised.  A neutral
mention of a group that hateful texts often name then no longer raises the score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.labelled import TRAINING_ROWS, add_scores, drop_high_scores, fit_logistic, training_texts
from tidyframe.llm.shingles import without_marks
from tidyframe.llm.words import hash_ranges, mix, small_batches, split_words

# Words that name groups of people; within a list each word can stand for any other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "gays", "lesbians", "transgender", "straight"),
    ("christians", "jews", "muslims", "hindus", "buddhists", "atheists"),
    ("blacks", "whites", "asians", "latinos", "africans", "europeans", "arabs"),
    ("frauen", "männer", "christen", "juden", "muslime", "ausländer"),
    ("femmes", "hommes", "chrétiens", "juifs", "musulmans", "étrangers"),
    ("mujeres", "hombres", "cristianos", "judíos", "musulmanes", "extranjeros"),
)
_PREFIXES = (4, 5)
_SLOTS = 1 << 20
# Features with a weight of their own; four times as many give the same held-out recall.
FEATURES = 512
TOXIC_SCORE = 0.5


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of every distinct feature: whole words and their first four and five bytes."""
    words = split_words(without_marks(texts))
    sizes = words.ends - words.starts
    found, owner = [words.hashes], [words.text_of]
    for size in _PREFIXES:
        longer = sizes > size
        starts = words.starts[longer]
        found.append(mix(hash_ranges(words.data, starts, starts + size), size))
        owner.append(owner[0][longer])
    slots = (np.concatenate(found) & np.uint64(_SLOTS - 1)).astype(np.int64)
    return np.concatenate(owner), slots


def _distinct_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of every feature, each once for a text, in text order."""
    owner, slots = text_features(texts)
    return np.divmod(np.unique(owner * _SLOTS + slots), _SLOTS)


@dataclass
class ToxicityModel:
    """Weights of the chosen feature slots, the first one for the intercept."""

    slots: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance from 0 to 1 that each text is toxic; NULL and empty texts get the intercept's chance."""
        place = np.zeros(_SLOTS, np.int32)
        place[self.slots] = np.arange(1, len(self.slots) + 1)
        owner, slots = text_features(texts)
        column = place[slots]
        hit = column > 0
        pairs = np.unique(owner[hit] * (len(self.slots) + 1) + column[hit])
        row, column = np.divmod(pairs, len(self.slots) + 1)
        margin = self.weights[0] + np.bincount(row, self.weights[column], len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_penalty: float = 100.0,
    rows: int = TRAINING_ROWS,
    features: int = FEATURES,
) -> ToxicityModel:
    """Fit on at most ``rows`` labelled texts that are not held out.

    Tasks count how many toxic and other texts have each feature.  The ``features`` that tell
    them apart most surely, and those of the group names in ``terms``, get a weight; the driver
    receives only these, for each text in the bounded sample.  Without
    labelled rows, or with one class only, every text gets the share of toxic rows (a half
    if there are none).
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, toxic = np.zeros((2, _SLOTS + 1), np.int64)
        for batch in small_batches(batches, 0):
            owner, slots = _distinct_features(batch.column(0))
            bad = batch.column(1).to_numpy() == 1
            held += np.append(np.bincount(slots, minlength=_SLOTS), len(bad))
            toxic += np.append(np.bincount(slots[bad[owner]], minlength=_SLOTS), bad.sum())
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (some, held[some], toxic[some])], ["slot", "held", "toxic"])

    sample = training_texts(docs, labels, label, rows)
    counts = sample.mapInArrow(counted, "slot long, held long, toxic long").groupBy("slot")
    counts = counts.agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic")).toArrow()
    with_any, with_toxic = np.zeros((2, _SLOTS + 1))
    with_any[counts["slot"]], with_toxic[counts["slot"]] = counts["held"], counts["toxic"]
    texts, positives = with_any[-1], with_toxic[-1]
    base = np.array([np.log((positives + 0.5) / (texts - positives + 0.5))])
    if positives in (0, texts):
        return ToxicityModel(np.zeros(0, np.int64), base)

    # Keep the features whose share of toxic texts differs most surely from that of the others.
    share = positives / texts
    surprise = (with_toxic - share * with_any) / np.sqrt(share * (1 - share) * np.maximum(with_any, 1) + 0.25)
    surprise[(with_any < 2) | (np.arange(_SLOTS + 1) == _SLOTS)] = 0
    groups = [[np.unique(text_features(pa.array([term]))[1]) for term in group] for group in terms]
    named = np.unique(np.concatenate([np.zeros(0, np.int64), *(s for group in groups for s in group)]))
    best = np.argsort(-np.abs(surprise), kind="stable")[:features]
    chosen = np.union1d(best[np.abs(surprise[best]) > 3], named[with_any[named] > 0])
    place = np.zeros(_SLOTS, np.int32)
    place[chosen] = np.arange(1, len(chosen) + 1)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            owner, slots = _distinct_features(batch.column(0))
            hit = place[slots] > 0
            bounds = np.searchsorted(owner[hit], np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(place[slots[hit]]))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1)], ["columns", "label"])

    found = sample.mapInArrow(listed, "columns array<int>, label int").toArrow()
    truth = found["label"].to_numpy().astype(float)
    matrix = np.zeros((len(truth), len(chosen) + 1), np.float32)
    sizes = pc.list_value_length(found["columns"]).to_numpy()
    matrix[np.repeat(np.arange(len(truth)), sizes), pc.list_flatten(found["columns"]).to_numpy()] = 1
    matrix[:, 0] = 1
    penalty = np.eye(len(chosen) + 1) * 0.1
    penalty[0, 0] = 1e-6
    for group in groups:
        for k, own in enumerate(group):
            # Texts that hold every feature of the term name the group.
            naming = int(matrix[:, place[own]].all(axis=1).sum()) if place[own].all() else 0
            for other in group[:k] + group[k + 1 :] if naming else ():
                change = np.zeros(len(chosen) + 1)
                change[place[own]] += 1
                change[place[other]] -= 1
                change[0] = 0
                penalty += swap_penalty * naming / (len(group) - 1) * np.outer(change, change)
    return ToxicityModel(chosen, fit_logistic(matrix, truth, penalty))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the column ``score``: the chance from 0 to 1 that the whole text is toxic.

    Every row and column stays; a NULL text scores like an empty one.
    """
    return add_scores(docs, model.score)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = TOXIC_SCORE) -> DataFrame:
    """``docs`` without the documents whose score is ``limit`` or more."""
    return drop_high_scores(docs, model.score, limit)
