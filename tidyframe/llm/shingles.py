"""Sets of word shingles: five words in a row, in lower case and without punctuation.

A word is a run of letters, combining marks and digits; everything else separates words.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidyframe.llm.words import mix, runs_of_words, split_words, text_bytes

SHINGLE_WORDS = 5
_HASH_BITS = 40
_PLAIN = bytes(k if k > 127 or chr(k).isalnum() else 32 for k in range(256))


@cache
def _separators() -> np.ndarray:
    """For each code point whether it is neither a letter, a combining mark nor a digit."""
    kinds = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    group, kind = np.frombuffer(kinds.encode(), np.uint8).reshape(-1, 2).T
    return (group != ord("L")) & (group != ord("M")) & ((group != ord("N")) | (kind != ord("d")))


def _blank_separators(data: np.ndarray) -> None:
    """Put spaces in the place of separators beyond ASCII in UTF-8 bytes."""
    lead = np.flatnonzero(data >= 0xC0)
    first = data[lead]
    size = 2 + (first >= 0xE0).astype(np.uint8) + (first >= 0xF0)
    code = (first & (127 >> size)).astype(np.int32)
    for k in range(1, 4):
        more = np.flatnonzero(size > k)
        code[more] = code[more] << 6 | data[lead[more] + k] & 63
    found = _separators()[code]
    lead, size = lead[found], size[found]
    for k in range(4):
        data[lead[size > k] + k] = 32


def without_marks(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with spaces for all that is neither a letter, a combining mark nor a digit."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    offsets, data = text_bytes(texts)
    plain = np.frombuffer(bytearray(data).translate(_PLAIN), np.uint8)
    _blank_separators(plain)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(plain))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending, as 40-bit hashes; and the range of each text's shingles.

    A text of one to four words has one shingle, all its words; one without words has none.
    """
    words = split_words(without_marks(texts))
    counts, owner = words.counts, words.text_of
    found = runs_of_words(words.hashes, SHINGLE_WORDS)
    last = words.bounds[1:][owner]
    at = np.flatnonzero(np.arange(len(owner)) + SHINGLE_WORDS <= last)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = np.zeros(len(short), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(SHINGLE_WORDS - 1):
            more = counts[short] > k
            whole[more] = mix(whole[more] * np.uint64(5) + words.hashes[words.bounds[short[more]] + k], 3)
    hashes = np.concatenate([found[at], whole]) >> np.uint64(64 - _HASH_BITS)
    owners = np.concatenate([owner[at], short]).astype(np.uint64)
    # Owner and hash in one number sort much faster than two columns.
    keys = np.sort(owners << np.uint64(_HASH_BITS) | hashes)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(_HASH_BITS))
    return keys & np.uint64(2**_HASH_BITS - 1), bounds


def set_names(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, the same for equal sets; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles, 21))])
    names = mix(sums[bounds[1:]] - sums[bounds[:-1]], 22)
    names[bounds[1:] == bounds[:-1]] = 0
    return names


def min_hashes(shingles: np.ndarray, bounds: np.ndarray, number: int) -> np.ndarray:
    """``number`` minimum hashes of each set as 32-bit numbers; zeros for an empty set."""
    found = np.zeros((len(bounds) - 1, number), np.uint32)
    filled = bounds[1:] > bounds[:-1]
    if filled.any():
        factors = mix(np.arange(number, dtype=np.uint64), 23) | np.uint64(1)
        spread = mix(shingles, 24)
        for k in range(number):
            found[filled, k] = np.minimum.reduceat(spread * factors[k], bounds[:-1][filled]) >> np.uint64(32)
    return found
