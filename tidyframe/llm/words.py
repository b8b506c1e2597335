"""Word hashes of whole Arrow columns, computed with numpy over the raw bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Its hash is a polynomial over the bytes with a
random value per byte; sums over prefixes give every word of a column at once,
so no Python loop runs per word or per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_CHUNK_BYTES = 1 << 15
_DEFAULT_BATCH = "67108864b"


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7)
_BASE = 0x2545F4914F6CDD1D
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    known = next(iter(_POWERS), 0)
    if known < size:
        with np.errstate(over="ignore"):
            up = np.full(size, _BASE, np.uint64)
            down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            up[0] = down[0] = 1
            found = np.cumprod(up), np.cumprod(down)
        _POWERS.clear()
        _POWERS[size] = found
        return found
    return _POWERS[known]


@dataclass
class Words:
    """Words of several texts: hashes, byte ranges in ``data``, and per text the range of its words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        """For each word the position of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; NULL counts as an empty text."""
    texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return ends - ends[0], raw[ends[0] : ends[-1]]


def slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most_bytes`` bytes each; a longer text stands alone."""
    offsets, _ = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1
        end = max(end, at + 1)
        yield at, end
        at = end


_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python 8 MB at a time, unless the session sets another size.

    Texts differ so much in length that batches with a fixed number of rows can fill an executor.
    """
    if spark.conf.get(_BATCH_SETTING) == _DEFAULT_BATCH:
        spark.conf.set(_BATCH_SETTING, "8m")


def small_batches(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``most_bytes`` of text each; a longer text stands alone."""
    for batch in batches:
        for start, end in slices(batch.column(column), most_bytes):
            yield batch.slice(start, end - start)


def find_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the bytes of a column, the range of words of each text, and the bytes."""
    offsets, data = text_bytes(texts)
    size = len(data)
    # A position is a break if it holds white space; texts follow each other without one.
    space = (data == 32) | ((data >= 9) & (data <= 13))
    first = np.zeros(size + 1, bool)
    first[offsets] = True
    before = np.ones(size, bool)
    before[1:] = space[:-1]
    starts = np.flatnonzero(~space & (before | first[:-1]))
    after = np.ones(size, bool)
    after[:-1] = space[1:]
    ends = np.flatnonzero(~space & (after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets), data


def split_words(texts: pa.Array) -> Words:
    """Find and hash every word of every text."""
    starts, ends, bounds, data = find_words(texts)
    return Words(hash_ranges(data, starts, ends), starts, ends, bounds, data)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of bytes; starts and ends must ascend."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    with np.errstate(over="ignore"):
        while at < len(starts):
            end = max(int(np.searchsorted(ends, starts[at] + _CHUNK_BYTES, side="right")), at + 1)
            low, high = starts[at], ends[end - 1]
            up, down = _powers(max(int(high - low), _CHUNK_BYTES) + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[data[low:high]] * up[: high - low], out=sums[1:])
            s, e = starts[at:end] - low, ends[at:end] - low
            hashes[at:end] = (sums[e] - sums[s]) * down[s]
            at = end
    return mix(hashes)


def runs_of_words(hashes: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """Hash of the ``length`` hashes from each position on; the last ``length - 1`` positions are missing."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factors = mix(np.arange(length, dtype=np.uint64), seed) | np.uint64(1)
    with np.errstate(over="ignore"):
        total = hashes[:n] * factors[0]
        for k in range(1, length):
            total += hashes[k : k + n] * factors[k]
    return mix(total)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starting word and hash of every window of ``length`` words that lies within one text."""
    found = runs_of_words(words.hashes, length)
    last = np.repeat(words.bounds[1:], words.counts)[: len(found)]
    at = np.flatnonzero(np.arange(len(found)) + length <= last)
    return at, found[at]


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's words where ``kept`` is true, joined by one space."""
    at = np.flatnonzero(kept)
    counts = np.diff(np.searchsorted(at, words.bounds))
    # A word brings the byte after it, a separator, unless it is the last one kept of its text.
    ends = words.ends[at] + 1
    ends[np.cumsum(counts)[counts > 0] - 1] -= 1
    size = len(words.data)
    change = np.zeros(size + 2, np.int8)
    change[words.starts[at]] += 1
    change[ends] -= 1
    taken = np.cumsum(change[:size], dtype=np.int8).astype(bool)
    separators = np.zeros(size + 1, bool)
    separators[words.ends] = True
    # Where a text ends in a word, the next text starts at that place; it holds no separator then.
    separators[words.starts] = False
    sizes = np.zeros(len(counts) + 1, np.int64)
    lengths = np.concatenate([[0], np.cumsum(ends - words.starts[at])])
    sizes[1:] = lengths[np.cumsum(counts)]
    joined = np.where(separators[:size], np.uint8(32), words.data)[taken]
    return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(sizes), pa.py_buffer(joined)).cast(pa.string())
