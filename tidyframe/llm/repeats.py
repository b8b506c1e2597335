"""Removal of long passages that an earlier document already holds, by recompression.

Two rounds give every document the same reading wherever a passage stands.  In each
round every symbol is, by its name alone, a left or a right one, and a left symbol
followed by a right one becomes one new symbol, named by its two parts.  Equal
passages thus break into equal symbols except for three words at either end, and a
break comes at least every fourth word.  The phrase of words after a break is the
passage's high-level symbol: documents that share none share no long passage.

Spark first asks which phrases several documents hold, and then, only for windows
that contain such a phrase, whether a document with a smaller id has the window.  What
the documents of one block share is settled there; blocks only tell each other which
phrases they hold, and the smallest id that has a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.blocks import (
    NAME_COLUMNS,
    NO_ID,
    answer,
    collect_answers,
    deal_names,
    first_owners,
    group_count,
    read_block,
    write_blocks,
)
from tidyframe.llm.words import Words, join_words, mix, runs_of_words, split_words
from tidyframe.sources.tables import write_snapshot
from tidyframe.workspace import fresh_path

WINDOW_WORDS = 13
# A window has its first settled break at its third to sixth word.
_UNSETTLED, _LONGEST_SYMBOL = 2, 4


def _join_pairs(names: np.ndarray, starts: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: names and first words of the symbols after joining each left symbol with a right one after it."""
    right = (mix(names, seed) >> np.uint64(63)).astype(bool)
    joined = np.zeros(len(names), bool)
    joined[1:] = ~right[:-1] & right[1:]
    heads = np.flatnonzero(~joined)
    found = names[heads]
    pair = np.append(joined[1:], False)[heads]
    with np.errstate(over="ignore"):
        found[pair] = mix(found[pair] * np.uint64(3) + names[heads[pair] + 1], seed)
    return found, starts[heads]


def symbol_starts(hashes: np.ndarray) -> np.ndarray:
    """First words of the symbols after two rounds."""
    names, starts = _join_pairs(hashes, np.arange(len(hashes)), 11)
    return _join_pairs(names, starts, 12)[1]


class _Block:
    """The words of a block's documents with their windows and phrases."""

    def __init__(self, raw: pa.Scalar, window: int):
        self.ids, self.texts = read_block(raw)
        self.words: Words = split_words(self.texts)
        hashes, size = self.words.hashes, len(self.words.hashes)
        owner = self.words.text_of
        self.owners = self.ids.fill_null(NO_ID).to_numpy()[owner]
        last = self.words.bounds[1:][owner]
        # Within a run of one word all windows are equal: only the first is asked about.
        same = np.zeros(size + 1, np.int64)
        same[2:] = np.cumsum((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
        self.starts = np.flatnonzero(np.arange(size) + window <= last)
        inner = same[self.starts + window] - same[self.starts] == window
        self.run_of = np.cumsum(~inner) - 1
        self.asked = self.starts[~inner]
        self.hashes = runs_of_words(hashes, window)[self.asked]
        breaks = symbol_starts(hashes)
        next_break = np.searchsorted(breaks, self.asked + _UNSETTLED)
        used, self.phrase_of = np.unique(next_break, return_inverse=True)
        phrase = window - _UNSETTLED - _LONGEST_SYMBOL + 1
        phrases, rows = runs_of_words(hashes, phrase, 2)[breaks[used]], owner[breaks[used]]
        self.phrases, first_row, self.name_of = first_owners(phrases, rows)
        self.shared_here = np.zeros(len(self.phrases), bool)
        self.shared_here[self.name_of[rows > first_row[self.name_of]]] = True

    def shared(self, groups: int, answers: pa.Table) -> np.ndarray:
        """Which asked windows contain a phrase that several documents hold."""
        held = self.shared_here | collect_answers(self.phrases, groups, answers)
        return held[self.name_of][self.phrase_of]


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words which also starts in a document with a smaller id.

    Words are separated by ASCII white space and compared exactly; windows are judged
    on the input.  Returns a row per input row: doc_id, text (the kept words, joined by
    one space), n_words and n_removed.  A NULL text counts as empty.  A NULL id counts
    as larger than all others; rows with equal ids leave each other alone.  Columns
    other than ``doc_id`` and ``text`` are ignored.  ``window`` is at least 7.
    """
    if window < _UNSETTLED + _LONGEST_SYMBOL + 1:
        raise ValueError("window must be at least 7 words")
    blocks = write_blocks(docs.select("doc_id", "text"))
    groups = group_count(blocks)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, raw in zip(batch.column("block").to_pylist(), batch.column("docs")):
                block = _Block(raw, window)
                yield deal_names(number, block.phrases, np.full(len(block.phrases), number), groups)

    def windows(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(docs["docs"][0], window)
        asked = block.shared(groups, answers)
        names, owners, _ = first_owners(block.hashes[asked], block.owners[block.asked[asked]])
        return pa.Table.from_batches([deal_names(key[0].as_py(), names, owners, groups)])

    def kept(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(docs["docs"][0], window)
        early = pc.equal(answers["round"], 1)
        found = block.shared(groups, answers.filter(early))
        owners = block.owners[block.asked[found]]
        names, smallest, place = first_owners(block.hashes[found], owners)
        elsewhere = collect_answers(names, groups, answers.filter(pc.invert(early)))
        found[found] = elsewhere[place] | (owners > smallest[place])
        removed = _covered(block.starts[found[block.run_of]], window, len(block.words.hashes))
        lost = np.bincount(block.words.text_of[removed], minlength=len(block.ids))
        columns = [block.ids, join_words(block.words, ~removed), pa.array(block.words.counts), pa.array(lost)]
        return pa.table(columns, ["doc_id", "text", "n_words", "n_removed"])

    shared = answer(blocks.mapInArrow(phrases, NAME_COLUMNS), lambda owner, smallest, largest: smallest < largest)
    shared = write_snapshot(shared.withColumn("round", F.lit(1)), fresh_path(docs.sparkSession, "shared-phrases"))
    by_block = blocks.groupBy("block")
    asked = by_block.cogroup(shared.groupBy("block")).applyInArrow(windows, NAME_COLUMNS)
    earlier = answer(asked, lambda owner, smallest, largest: smallest < owner).withColumn("round", F.lit(2))
    answers = shared.unionByName(earlier).groupBy("block")
    return by_block.cogroup(answers).applyInArrow(kept, "doc_id long, text string, n_words long, n_removed long")


def _covered(starts: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a window that begins at one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return np.cumsum(change)[:size] > 0
